SELECT * REPLACE (nullif(claim_no, '') AS claim_no, nullif(nature, '') AS nature, nullif(claim_status, '') AS claim_status)
FROM saved_rows
WHERE NOT regexp_matches(concat(claim_no, nature, claim_status), $BEYOND_LATIN1)
