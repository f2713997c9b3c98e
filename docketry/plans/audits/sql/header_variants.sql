-- uses: document_rows
WITH headers AS (
    SELECT doc_id, [upper(replace(trim(regexp_replace(c, $SPACES, ' ', 'g')), 'ß', 'SS')) FOR c IN cells] AS words
    FROM document_rows
    WHERE (court = 'tjac' AND nth_table = 1 AND nth_row = 2)
       OR (court = 'tjal' AND column_0 = 'N°')
       OR (court = 'tjsp' AND column_0 = 'Processo DEPRE')
)
SELECT court, coalesce(array_to_string([w FOR w IN words IF w <> ''], '|'), '') AS header_text,
       count(*) AS header_rows, count(DISTINCT doc_id) AS doc_count,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM headers JOIN listing_runs USING (doc_id)
GROUP BY ALL
