-- uses: claim_lines
WITH moves AS (
    SELECT *, [coalesce(nullif(upper(replace(regexp_replace(s, $PADDING, '', 'g'), 'ß', 'SS')), ''), '(none)')
               FOR s IN [claim_status, next_status]] AS labels
    FROM claim_lines
    WHERE next_date IS NOT NULL
), counted AS (
    SELECT court, labels[1] AS from_status, if(stays, labels[2], '(gone)') AS to_status, count(*) AS move_count,
           avg(next_date - snapshot_date) AS mean_days
    FROM moves
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_days), move_count / sum(move_count) OVER (PARTITION BY court, from_status) AS move_share, mean_days
FROM counted
