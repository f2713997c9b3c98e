-- uses: snapshot_dates, current_queue
WITH outflows AS (
    SELECT court, entity_code, sum(amount)::DOUBLE AS outflow
    FROM saved_rows a JOIN snapshot_dates d USING (court, entity_code, snapshot_date)
    WHERE claim_no IS NOT NULL AND next_date IS NOT NULL
      AND NOT EXISTS (FROM saved_rows b WHERE b.court = a.court AND b.entity_code = a.entity_code
                                          AND b.snapshot_date = d.next_date AND b.claim_no = a.claim_no)
    GROUP BY ALL
    HAVING outflow > 0
), spans AS (
    SELECT court, entity_code, max(snapshot_date) - min(snapshot_date) AS span FROM saved_rows GROUP BY ALL
)
SELECT court, entity_code, line_no, claim_no, (amount_ahead + coalesce(amount, 0))::DECIMAL(28,2) AS amount_through,
       outflow * 365 / span AS yearly_outflow, amount_through / yearly_outflow AS wait_years
FROM current_queue JOIN spans USING (court, entity_code) LEFT JOIN outflows USING (court, entity_code)
