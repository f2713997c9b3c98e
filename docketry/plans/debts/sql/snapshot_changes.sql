-- uses: claim_lines
SELECT court, entity_code, next_date AS snapshot_date, claim_no, a.snapshot_date AS previous_date,
       if(stays, 'CHANGED', 'REMOVED') AS change_type,
       amount AS old_amount, next_amount AS new_amount, claim_status AS old_status, next_status AS new_status
FROM claim_lines a
WHERE next_date IS NOT NULL
  AND (NOT stays OR amount IS DISTINCT FROM next_amount OR claim_status IS DISTINCT FROM next_status)
UNION ALL
SELECT court, entity_code, snapshot_date, claim_no, previous_date, 'ADDED', NULL, amount, NULL, claim_status
FROM claim_lines a
WHERE previous_date IS NOT NULL
  AND NOT EXISTS (FROM saved_rows b WHERE b.court = a.court AND b.entity_code = a.entity_code
                                      AND b.snapshot_date = a.previous_date AND b.claim_no = a.claim_no)
