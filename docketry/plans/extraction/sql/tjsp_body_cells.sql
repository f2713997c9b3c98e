-- The cleaned cells of the data rows below each São Paulo table's header.
-- uses: document_cells, tjsp_tables
SELECT doc_id, page_no, table_no, row_no, col_no, nullif(cleaned, '') AS cell_text
FROM (SELECT *, regexp_replace(regexp_replace(cell_text, '[*\n]', '', 'g'), $SPACES, ' ', 'g') AS cleaned
      FROM document_cells JOIN tjsp_tables USING (doc_id, page_no, table_no)
      WHERE row_no > header_row)
WINDOW same_row AS (PARTITION BY doc_id, page_no, table_no, row_no)
QUALIFY raw_columns - count(cleaned) OVER same_row <= 2
    AND count(*) FILTER (col_no = 0 AND regexp_matches(cleaned, '^(Total do Ano|TOTAL GERAL)')) OVER same_row = 0
