-- uses: document_cells
WITH documents AS (
    SELECT doc_id, lag(doc_id) OVER (PARTITION BY court, entity_code ORDER BY started_at, doc_id) AS previous_doc_id,
           cell_count
    FROM listing_runs JOIN (SELECT doc_id, count(*) AS cell_count FROM document_cells GROUP BY ALL) USING (doc_id)
), unmatched AS (
    SELECT doc_id, page_no, table_no, row_no, col_no
    FROM (SELECT * FROM document_cells
          UNION ALL
          SELECT c.* REPLACE (d.doc_id AS doc_id) FROM document_cells c JOIN documents d ON c.doc_id = d.previous_doc_id)
    GROUP BY doc_id, page_no, table_no, row_no, col_no, cell_text
    HAVING count(*) = 1
), changes AS (
    SELECT doc_id, count(DISTINCT (page_no, table_no, row_no, col_no)) AS positions FROM unmatched GROUP BY ALL
)
SELECT documents.*, CASE WHEN previous_doc_id IS NOT NULL THEN coalesce(positions, 0) END AS changed_cells,
       changed_cells IS NOT DISTINCT FROM 0 AS unchanged
FROM documents LEFT JOIN changes USING (doc_id)
