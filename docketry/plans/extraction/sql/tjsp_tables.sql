-- Each São Paulo page table with the row number of its first header.
-- uses: document_cells
SELECT doc_id, page_no, table_no,
       min(row_no) FILTER (col_no = 0 AND cell_text = 'Processo DEPRE') AS header_row,
       count(DISTINCT row_no) AS raw_rows, count(DISTINCT col_no) AS raw_columns
FROM document_cells
WHERE court = 'tjsp'
GROUP BY ALL
