SELECT court, entity_code, snapshot_date, line_no, claim_no, nature, filed_on, preferred, claim_status, amount
FROM saved_rows
WHERE snapshot_date <= DATE '2024-09-30'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY court, entity_code)
