-- uses: document_rows, tjsp_listing_export
WITH stated AS (
    SELECT doc_id,
           sum(try_cast(regexp_extract(translate([c FOR c IN cells IF c <> ''][-1], ',.', '.'), $NUMBER, 1)
                        AS DECIMAL(18,2))) FILTER (column_0 LIKE 'TOTAL GERAL%')::DECIMAL(28,2) AS stated_saldo
    FROM document_rows
    WHERE court = 'tjsp'
    GROUP BY ALL
)
SELECT doc_id, stated_saldo, count(row_no) AS exported_rows, coalesce(sum(saldo), 0)::DECIMAL(28,2) AS exported_saldo,
       (stated_saldo - exported_saldo)::DECIMAL(28,2) AS difference,
       CASE WHEN difference IS NULL THEN 'NO_TOTAL' WHEN difference = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS verdict
FROM stated LEFT JOIN tjsp_listing_export USING (doc_id)
GROUP BY doc_id, stated_saldo
