-- uses: latest_rows
SELECT court, entity_code, line_no, claim_no, amount,
       (sum(amount) OVER (PARTITION BY court ORDER BY entity_code, line_no))::DECIMAL(28,2) AS running_amount,
       (floor(running_amount)::HUGEINT // 2000000 - floor(running_amount - amount)::HUGEINT // 2000000)::BIGINT AS hits
FROM latest_rows
WHERE amount > 0
QUALIFY hits > 0
