WITH starts AS (
    SELECT doc_id, landed_at AS session_start
    FROM (SELECT DISTINCT doc_id, landed_at FROM grid_cells)
    QUALIFY (landed_at - lag(landed_at) OVER (PARTITION BY doc_id ORDER BY landed_at) <= INTERVAL 5 MINUTE) IS NOT TRUE
)
SELECT c.doc_id, session_start, max(landed_at) AS session_end, count(DISTINCT batch_no) AS batch_count,
       min(row_no) AS first_row, max(row_no) AS last_row
FROM grid_cells c ASOF JOIN starts s ON c.doc_id = s.doc_id AND c.landed_at >= s.session_start
GROUP BY ALL
