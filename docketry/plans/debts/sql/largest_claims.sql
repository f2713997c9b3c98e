-- uses: current_queue
SELECT court, (row_number() OVER (PARTITION BY court ORDER BY amount DESC, entity_code, line_no))::INT AS amount_rank,
       entity_code, entity_name, snapshot_date, line_no, queue_position, claim_no, amount
FROM current_queue
WHERE amount IS NOT NULL
QUALIFY amount_rank <= 20
