-- Each row of a page table as a list of cells, with its place in the table and the table's place in the document.
-- uses: document_cells
SELECT court, doc_id, page_no, table_no, row_no,
       list(cell_text ORDER BY col_no) AS cells,
       max(cell_text) FILTER (col_no = 0) AS column_0,
       dense_rank() OVER (PARTITION BY doc_id ORDER BY page_no, table_no) AS nth_table,
       row_number() OVER (PARTITION BY doc_id, page_no, table_no ORDER BY row_no) AS nth_row
FROM document_cells
GROUP BY court, doc_id, page_no, table_no, row_no
