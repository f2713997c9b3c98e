-- uses: latest_rows
SELECT court, entity_code, line_no, entity_name, snapshot_date, claim_no, amount,
       row_number() OVER (queue ORDER BY line_no) AS queue_position,
       coalesce(sum(amount) OVER (queue ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           ::DECIMAL(28,2) AS amount_ahead,
       coalesce(sum(amount) OVER queue, 0)::DECIMAL(28,2) AS queue_total
FROM latest_rows LEFT JOIN entities USING (court, entity_code)
WINDOW queue AS (PARTITION BY court, entity_code)
