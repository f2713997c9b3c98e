WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH)))
               AS month_end
    FROM saved_rows
), snapshots AS (
    SELECT court, entity_code, snapshot_date, count(*) AS lines, sum(amount) AS amount FROM saved_rows GROUP BY ALL
), represented AS (
    SELECT * FROM snapshots JOIN months ON month_end - snapshot_date BETWEEN 0 AND 365
    QUALIFY row_number() OVER (PARTITION BY court, entity_code, month_end ORDER BY snapshot_date DESC) = 1
)
SELECT court, month_end, count(*) AS entity_count,
       count(*) FILTER (snapshot_date < date_trunc('month', month_end)) AS carried_entities,
       sum(lines)::BIGINT AS row_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       max(month_end - snapshot_date)::INT AS oldest_days
FROM represented
GROUP BY ALL
