-- uses: latest_rows
SELECT court, entity_code,
       CASE WHEN waited IS NULL OR waited < 0 THEN 'UNKNOWN' WHEN waited < 365 THEN 'UNDER_1Y'
            WHEN waited < 1095 THEN '1Y_TO_3Y' WHEN waited < 3650 THEN '3Y_TO_10Y' ELSE 'OVER_10Y' END AS age_band,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       (list(waited ORDER BY waited) FILTER (waited >= 0))[(count(*) + 1) // 2]::INT AS median_age_days
FROM (SELECT *, snapshot_date - filed_on AS waited FROM latest_rows)
GROUP BY ALL
