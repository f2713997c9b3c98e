WITH found AS (
    SELECT doc_id,
           unnest(regexp_extract_all(replace(cell_text, chr(10), ''), '\d{7}[-–]\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}')) AS printed
    FROM (SELECT doc_id, cell_text FROM pdf_cells UNION ALL SELECT doc_id, cell_text FROM grid_cells)
)
SELECT replace(printed, '–', '-') AS case_no, string_split(printed, '.')[2]::INT AS case_year,
       replace(regexp_replace(printed, '(\d+)\D(\d+)(.*)', '\1\3\2'), '.', '')::HUGEINT % 97 = 1 AS check_ok,
       count(DISTINCT doc_id) AS doc_count, bool_or(contains(printed, '–')) AS seen_with_en_dash
FROM found
GROUP BY ALL
