-- Each snapshot with the dates of its entity's previous and next one.
SELECT *, lag(snapshot_date) OVER in_time AS previous_date, lead(snapshot_date) OVER in_time AS next_date
FROM (SELECT DISTINCT court, entity_code, snapshot_date FROM saved_rows)
WINDOW in_time AS (PARTITION BY court, entity_code ORDER BY snapshot_date)
