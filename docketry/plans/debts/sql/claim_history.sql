-- uses: claim_lines
WITH versions AS (
    SELECT *, 1 + count(*) FILTER (NOT stays OR amount IS DISTINCT FROM next_amount
                                             OR claim_status IS DISTINCT FROM next_status)
                  OVER (PARTITION BY court, entity_code, claim_no ORDER BY snapshot_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS version_no
    FROM claim_lines
)
SELECT court, entity_code, claim_no, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, version_no::INT AS version_no, amount, claim_status
FROM versions
GROUP BY ALL
