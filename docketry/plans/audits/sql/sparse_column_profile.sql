-- uses: document_cells, tjsp_tables, tjsp_body_cells
WITH table_columns AS (
    SELECT DISTINCT doc_id, page_no, table_no, col_no
    FROM document_cells JOIN tjsp_tables USING (doc_id, page_no, table_no)
    WHERE header_row IS NOT NULL
), heights AS (
    SELECT doc_id, page_no, table_no, count(DISTINCT row_no) AS height FROM tjsp_body_cells GROUP BY ALL
), fills AS (
    SELECT doc_id, page_no, table_no, col_no, count(cell_text) AS filled FROM tjsp_body_cells GROUP BY ALL
), judged AS (
    SELECT doc_id, page_no, table_no, col_no,
           coalesce(height, 0) AS row_count, row_count - coalesce(filled, 0) AS null_count,
           CASE WHEN null_count = row_count THEN 'EMPTY' WHEN 2 * null_count > row_count THEN 'SPARSE' ELSE 'KEPT' END
               AS verdict
    FROM table_columns
    LEFT JOIN heights USING (doc_id, page_no, table_no)
    LEFT JOIN fills USING (doc_id, page_no, table_no, col_no)
)
SELECT *, CASE WHEN verdict = 'KEPT'
               THEN row_number() OVER (PARTITION BY doc_id, page_no, table_no, verdict ORDER BY col_no) - 1
          END::INT AS new_col_no
FROM judged
