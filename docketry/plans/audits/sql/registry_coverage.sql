WITH registered AS (
    SELECT court, entity_code, max(started_at)::DATE AS last_day
    FROM entities LEFT JOIN listing_runs USING (court, entity_code)
    GROUP BY ALL
)
SELECT c.*,
       (SELECT count(*) FROM registered WHERE court = c.court) AS entity_count,
       (SELECT count(*) FROM listing_runs WHERE court = c.court) AS run_count,
       (SELECT count(*) FROM listing_runs ANTI JOIN entities USING (court, entity_code) WHERE court = c.court)
           AS unknown_entity_runs,
       (SELECT count(*) FROM registered WHERE court = c.court AND last_day IS NULL) AS never_run,
       (SELECT count(*) FROM registered
        WHERE court = c.court AND last_day + 30 < (SELECT max(started_at)::DATE FROM listing_runs)) AS stale,
       (SELECT max(started_at) FROM listing_runs WHERE court = c.court) AS last_run_at
FROM courts c
