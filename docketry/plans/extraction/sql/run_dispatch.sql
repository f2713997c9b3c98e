WITH judged AS (
    SELECT doc_id, court, entity_code, started_at::DATE AS snapshot_date, entity_name,
           CASE WHEN implemented IS NULL THEN 'UNKNOWN_COURT'
                WHEN NOT implemented THEN 'NOT_IMPLEMENTED'
                WHEN entity_name IS NULL THEN 'UNKNOWN_ENTITY'
                WHEN row_number() OVER latest_first > 1 THEN 'SUPERSEDED'
                ELSE 'READY' END AS run_status
    FROM listing_runs LEFT JOIN courts USING (court) LEFT JOIN entities USING (court, entity_code)
    WINDOW latest_first AS (PARTITION BY court, entity_code, started_at::DATE ORDER BY started_at DESC, doc_id DESC)
)
SELECT * EXCLUDE (entity_name),
       CASE WHEN run_status IN ('READY', 'SUPERSEDED') THEN entity_name || '_' || snapshot_date || '.csv' END
           AS file_name,
       run_status = 'READY' AND count(*) OVER (PARTITION BY run_status, entity_name, snapshot_date) > 1 AS name_clash
FROM judged
