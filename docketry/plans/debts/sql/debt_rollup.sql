-- uses: latest_rows
SELECT CASE WHEN court IS NULL THEN 'TOTAL' WHEN entity_code IS NULL THEN 'COURT' WHEN nature IS NULL THEN 'ENTITY'
            ELSE 'NATURE' END AS rollup_level,
       court, entity_code, nature, count(*) AS row_count, count(*) - count(amount) AS unpriced_rows,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       coalesce(sum(amount) FILTER (preferred), 0)::DECIMAL(28,2) AS preferred_amount
FROM (SELECT * REPLACE (
          coalesce(nullif(upper(replace(regexp_replace(nature, $PADDING, '', 'g'), 'ß', 'SS')), ''), 'UNKNOWN') AS nature)
      FROM latest_rows)
GROUP BY ROLLUP (court, entity_code, nature)
HAVING row_count > 0
