-- uses: latest_rows
SELECT regexp_replace(claim_no, '\D', '', 'g') AS claim_digits, count(*) AS row_count,
       count(DISTINCT (court, entity_code)) AS entity_count, sum(amount)::DECIMAL(28,2) AS total_amount,
       max(amount) AS largest_amount, min(court) AS first_court,
       first(entity_code ORDER BY court, entity_code) AS first_entity_code
FROM latest_rows
WHERE claim_digits <> ''
GROUP BY ALL
HAVING row_count >= 2
