-- uses: claim_lines
SELECT court, entity_code, snapshot_date, claim_no, next_date, line_no, amount,
       count(*) FILTER (stays AND upper(regexp_replace(claim_status, $PADDING, '', 'g')) IS DISTINCT FROM 'SUSPENSO')
           OVER (PARTITION BY court, entity_code, snapshot_date ORDER BY line_no) AS passed_claims
FROM claim_lines
WHERE next_date IS NOT NULL
QUALIFY NOT stays AND preferred IS NOT TRUE AND passed_claims > 0
