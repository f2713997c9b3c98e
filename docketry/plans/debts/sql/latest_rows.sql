-- The rows of each entity's latest snapshot.
SELECT * FROM saved_rows QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY court, entity_code)
