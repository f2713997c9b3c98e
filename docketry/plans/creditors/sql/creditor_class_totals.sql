-- uses: creditor_list_export
WITH amounts AS (
    SELECT process_id, upper(replace(classe, 'ß', 'SS')) AS creditor_class,
           [try_cast(regexp_extract(if(t IN ('', '-'), '0', t), $NUMBER, 1) AS DECIMAL(18,2))::DECIMAL(28,2)
            FOR t IN [trim(replace(replace(printed, 'R$', ''), ',', '.'))
                      FOR printed IN [valor_total, fgts_corrente, fgts_rescisorio, iliquido, liquido]]] AS a
    FROM creditor_list_export
)
SELECT process_id, creditor_class, count(*) AS row_count, count(*) FILTER (NOT readable) AS unreadable_rows,
       count(*) FILTER (a[1] <> a[2] + a[3] + a[4] + a[5]) AS unbalanced_rows,
       sum(if(readable, a[1], 0))::DECIMAL(28,2) AS total_amount,
       sum(if(readable, a[2] + a[3], 0))::DECIMAL(28,2) AS fgts_amount,
       sum(if(readable, a[4], 0))::DECIMAL(28,2) AS iliquido_amount,
       sum(if(readable, a[5], 0))::DECIMAL(28,2) AS liquido_amount
FROM (SELECT *, list_count(a) = 5 AS readable FROM amounts)
GROUP BY ALL
