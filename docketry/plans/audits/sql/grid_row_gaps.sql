SELECT doc_id, lag(row_no, 1, 0) OVER (PARTITION BY doc_id ORDER BY row_no) + 1 AS gap_from, row_no - 1 AS gap_to,
       gap_to - gap_from + 1 AS missing_rows, max(row_no) OVER (PARTITION BY doc_id) AS last_row
FROM (SELECT DISTINCT doc_id, row_no FROM grid_cells WHERE row_no >= 1)
QUALIFY missing_rows > 0
