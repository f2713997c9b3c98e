-- The first line of each claim in each snapshot, and how the claim stands in the next snapshot.
-- uses: snapshot_dates
WITH lines AS (
    SELECT * FROM saved_rows JOIN snapshot_dates USING (court, entity_code, snapshot_date)
    WHERE claim_no IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY court, entity_code, snapshot_date, claim_no)
)
SELECT a.*, b.line_no IS NOT NULL AS stays, b.amount AS next_amount, b.claim_status AS next_status
FROM lines a
LEFT JOIN lines b
  ON a.court = b.court AND a.entity_code = b.entity_code AND a.claim_no = b.claim_no AND a.next_date = b.snapshot_date
