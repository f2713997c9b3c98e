-- uses: claim_lines
SELECT court, entity_code, claim_no, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS times_seen, first(amount ORDER BY snapshot_date) AS first_amount,
       last(amount ORDER BY snapshot_date) AS last_amount, last(claim_status ORDER BY snapshot_date) AS last_status,
       last(line_no ORDER BY snapshot_date) AS last_line_no, bool_or(next_date IS NULL) AS still_listed
FROM claim_lines
GROUP BY ALL
