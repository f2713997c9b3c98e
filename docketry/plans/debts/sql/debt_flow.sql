-- uses: snapshot_dates
WITH claims AS (
    SELECT d.court, d.entity_code, d.snapshot_date, d.previous_date, claim_no,
           sum(coalesce(amount, 0)) FILTER (s.snapshot_date = d.previous_date) AS earlier,
           sum(coalesce(amount, 0)) FILTER (s.snapshot_date = d.snapshot_date) AS later
    FROM snapshot_dates d JOIN saved_rows s USING (court, entity_code)
    WHERE d.previous_date IS NOT NULL AND s.snapshot_date IN (d.previous_date, d.snapshot_date)
    GROUP BY ALL
)
SELECT court, entity_code, snapshot_date, previous_date,
       sum(earlier)::DECIMAL(28,2) AS opening_amount,
       count(*) FILTER (earlier IS NULL) AS added_claims,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28,2) AS added_amount,
       count(*) FILTER (later IS NULL) AS removed_claims,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28,2) AS removed_amount,
       coalesce(sum(later - earlier), 0)::DECIMAL(28,2) AS revalued_amount,
       sum(later)::DECIMAL(28,2) AS closing_amount
FROM claims
GROUP BY ALL
