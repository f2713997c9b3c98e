-- Every row of every process page's creditor table as a list of cleaned cell texts.
WITH pages AS (
    SELECT process_id, flatten([regexp_extract_all(body, '(?s)<tr[\s>].*?</tr>') FOR body IN regexp_extract_all(
               html, '(?s)<tbody[^>]*\sclass=["'']([^"'']*\s)?tabela-creadores[\s"''].*?</tbody>')]) AS trs
    FROM creditor_html
), table_rows AS (
    SELECT process_id, unnest(trs) AS tr, generate_subscripts(trs, 1) - 1 AS row_no FROM pages
), texts AS (
    SELECT *, [regexp_replace(td, '<[a-z/!]([^>"'']|"[^"]*"|''[^'']*'')*>', '', 'g')
               FOR td IN regexp_extract_all(tr, '(?s)<td[\s>].*?</td>')] AS encoded
    FROM table_rows
)
SELECT process_id, row_no::INT AS row_no,
       [trim(translate(regexp_replace(
            replace(replace(replace(replace(replace(replace(
                t, '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
            $SPACES, ' ', 'g'), '/.', '-')) FOR t IN encoded] AS c
FROM texts
