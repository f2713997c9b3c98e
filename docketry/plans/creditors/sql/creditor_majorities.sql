-- uses: keyed_creditors
WITH holdings AS (
    SELECT process_id, upper(replace(classe, 'ß', 'SS')) AS creditor_class,
           coalesce(tax_id, upper(replace(nome, 'ß', 'SS'))) AS creditor_key, sum(amount)::DECIMAL(28,2) AS held_amount
    FROM keyed_creditors
    WHERE amount > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER largest_first)::INT AS holder_rank, sum(held_amount) OVER largest_first AS running,
           sum(held_amount) OVER (PARTITION BY process_id, creditor_class) AS total
    FROM holdings
    WINDOW largest_first AS (PARTITION BY process_id, creditor_class ORDER BY held_amount DESC, creditor_key)
)
SELECT process_id, creditor_class, holder_rank, creditor_key, held_amount, running::DOUBLE / total::DOUBLE AS running_share
FROM ranked
QUALIFY holder_rank <= min(holder_rank) FILTER (running > total - running) OVER (PARTITION BY process_id, creditor_class)
