WITH ends AS (
    SELECT court, entity_code, max(snapshot_date) FILTER (snapshot_date <= DATE '2024-06-30') AS old_date,
           max(snapshot_date) FILTER (snapshot_date <= DATE '2024-12-31') AS new_date
    FROM saved_rows
    GROUP BY court, entity_code
), lines AS (
    SELECT * FROM saved_rows JOIN ends USING (court, entity_code)
    WHERE claim_no IS NOT NULL AND old_date IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY court, entity_code, snapshot_date, claim_no)
)
SELECT court, entity_code, claim_no,
       CASE WHEN a.line_no IS NULL THEN 'ADDED' WHEN b.line_no IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       a.amount AS old_amount, b.amount AS new_amount, a.claim_status AS old_status, b.claim_status AS new_status
FROM (FROM lines WHERE snapshot_date = old_date) a
FULL JOIN (FROM lines WHERE snapshot_date = new_date) b USING (court, entity_code, claim_no)
WHERE change_type <> 'CHANGED' OR old_amount IS DISTINCT FROM new_amount OR old_status IS DISTINCT FROM new_status
