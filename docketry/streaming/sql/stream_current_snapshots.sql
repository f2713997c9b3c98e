-- uses: latest_rows
SELECT court, entity_code, snapshot_date, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       first(claim_no ORDER BY line_no) AS front_claim_no
FROM latest_rows
GROUP BY ALL
