-- uses: tjsp_listing_export
WITH latest AS (
    SELECT *, regexp_replace(numero_ordem, $PADDING, '', 'g') AS order_no
    FROM tjsp_listing_export JOIN listing_runs USING (doc_id)
    QUALIFY rank() OVER (PARTITION BY entity_code ORDER BY started_at DESC, doc_id DESC) = 1
)
SELECT entity_code, if(regexp_full_match(order_no, '\d+/\d{4}'), right(order_no, 4), '0')::INT AS budget_year, doc_id,
       count(*) AS row_count, count(*) FILTER (valor_pago > 0) AS rows_with_payment,
       sum(valor_pago)::DECIMAL(28,2) AS total_paid, sum(saldo)::DECIMAL(28,2) AS total_saldo,
       total_paid::DOUBLE / nullif(total_paid + total_saldo, 0)::DOUBLE AS paid_share
FROM latest
GROUP BY entity_code, budget_year, doc_id
