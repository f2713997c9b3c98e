-- uses: keyed_creditors
WITH weighed AS (
    SELECT *, upper(replace(nome, 'ß', 'SS')) AS spelling, count(*) OVER (PARTITION BY tax_id, spelling) AS uses,
           coalesce(sum(amount) OVER (PARTITION BY tax_id, process_id), 0) AS in_process
    FROM keyed_creditors
    WHERE tax_id IS NOT NULL
)
SELECT tax_id, if(length(tax_id) = 11, 'PERSON', 'COMPANY') AS creditor_kind,
       first(spelling ORDER BY uses DESC, spelling) FILTER (spelling <> '') AS creditor_name,
       count(*) AS row_count, count(DISTINCT process_id) AS process_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       first(process_id ORDER BY in_process DESC, process_id) AS top_process_id
FROM weighed
GROUP BY ALL
