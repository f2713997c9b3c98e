WITH texts AS (
    SELECT *, [unicode(c) FOR c IN regexp_extract_all(content, '(?s).')] AS code_points
    FROM (UNPIVOT saved_rows ON claim_no, nature, claim_status INTO NAME column_name VALUE content)
)
SELECT court, entity_code, snapshot_date, line_no, column_name, len(bad)::INT AS bad_count,
       list_position(code_points, bad[1])::INT AS first_position, bad[1] AS first_code_point
FROM (SELECT *, [c FOR c IN code_points IF c > 255] AS bad FROM texts)
WHERE len(bad) > 0
