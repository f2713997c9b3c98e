-- uses: named_processes
WITH entries AS (
    SELECT DISTINCT process_id, doc_no, process_name,
           upper(replace(trim(translate(regexp_replace(coalesce(d.doc_name, ''), $SPACES, ' ', 'g'), '/.', '-')),
                         'ß', 'SS')) AS doc_name,
           d.href
    FROM process_docs d JOIN named_processes p USING (process_id)
    WHERE p.href <> '' AND process_name IS NOT NULL
)
SELECT *, process_name || '/Credores/' || doc_name || '.pdf' AS target_path,
       coalesce(href, '') <> '' AND row_number() OVER (
           PARTITION BY process_name, doc_name, href <> '' ORDER BY process_id DESC, doc_no DESC) = 1 AS is_saved
FROM entries
