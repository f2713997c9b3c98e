-- uses: tjsp_tables, tjsp_listing_export
WITH ranged AS (
    SELECT *, (page_no - 1) // 50 * 50 + 1 AS first_page,
           least(first_page + 49, max(page_no) OVER (PARTITION BY doc_id)) AS last_page
    FROM tjsp_tables
    WHERE page_no >= 1
)
SELECT doc_id, first_page, last_page, first_page || '-' || last_page AS page_range,
       count(DISTINCT page_no) AS page_count, count(DISTINCT (page_no, table_no)) AS table_count,
       count(row_no) AS row_count, coalesce(sum(saldo), 0)::DECIMAL(28,2) AS total_saldo
FROM ranged LEFT JOIN tjsp_listing_export USING (doc_id, page_no, table_no)
GROUP BY ALL
