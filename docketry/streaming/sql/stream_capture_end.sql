WITH
seen AS (SELECT doc_id, batch_no, landed_at, max(row_no) AS row_no FROM grid_cells GROUP BY ALL),
marks AS (SELECT doc_id, started_at AS mark FROM listing_runs UNION SELECT doc_id, landed_at FROM seen),
instants AS (
    SELECT DISTINCT doc_id, started_at, instant
    FROM listing_runs
    JOIN (SELECT doc_id, unnest([mark, mark + INTERVAL 5 MINUTE]) AS instant FROM marks) USING (doc_id)
    WHERE court = 'tjam' AND instant BETWEEN started_at AND greatest(started_at, (SELECT max(landed_at) FROM seen))),
batches AS (
    SELECT i.doc_id, started_at, instant, batch_no, max(row_no) AS last_row, max(landed_at) AS heard_at
    FROM instants i LEFT JOIN seen s ON i.doc_id = s.doc_id AND landed_at <= instant
    GROUP BY ALL),
judged AS (
    SELECT a.doc_id, a.instant AS status_from,
        CASE
            WHEN count(b.batch_no) > 0 THEN 'ENDED'
            WHEN a.instant >= greatest(a.started_at, max(a.heard_at)) + INTERVAL 5 MINUTE THEN 'STALLED'
            ELSE 'OPEN'
        END AS capture_status,
        max(a.last_row) AS last_row
    FROM batches a LEFT JOIN batches b
        ON a.doc_id = b.doc_id AND a.instant = b.instant AND a.batch_no + 1 = b.batch_no AND a.last_row = b.last_row
    GROUP BY a.doc_id, a.instant, a.started_at),
periods AS (
    SELECT * FROM judged
    QUALIFY capture_status IS DISTINCT FROM lag(capture_status) OVER (PARTITION BY doc_id ORDER BY status_from))
SELECT *, status_from = max(status_from) OVER (PARTITION BY doc_id) AS is_current FROM periods
