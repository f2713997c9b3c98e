-- The typed rows of the Amazonas dashboard, each from the lowest batch that shows it.
WITH first_batches AS (
    SELECT * FROM grid_cells JOIN listing_runs USING (doc_id)
    WHERE court = 'tjam'
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY doc_id, row_no)
), wide AS (
    SELECT doc_id, row_no, batch_no, map_from_entries(list(DISTINCT (col_no, cell_text))) AS shown
    FROM first_batches
    GROUP BY ALL
), cleaned AS (
    SELECT *, [regexp_replace(coalesce(shown[n::INT], ''), $PADDING, '', 'g') FOR n IN range(1, 12)] AS c FROM wide
)
SELECT doc_id, row_no, batch_no, c[2] AS ordem, upper(replace(c[3], 'ß', 'SS')) AS ente, c[4] AS exercicio,
       regexp_replace(c[5], '(\d{7})–(\d{2}\.\d{4}\.\d\.\d{2}\.\d{4})', '\1-\2', 'g') AS numero_precatorio,
       CASE WHEN regexp_full_match(c[6], '\d\d?/\d\d?/\d{4}') AND c[6] NOT LIKE '%/0000'
            THEN try_strptime(c[6], '%m/%d/%Y')::DATE END AS data_apresentacao,
       coalesce(shown[7], '') AS hora_apresentacao,
       upper(replace(c[8], 'ß', 'SS')) AS natureza,
       try_cast(regexp_extract(translate(replace(c[9], 'R$', ''), ',.', '.'), $NUMBER, 1) AS DECIMAL(18,2))
           AS valor_requisitorio,
       upper(replace(c[10], 'ß', 'SS')) AS situacao,
       CASE WHEN shown[11] <> '' THEN upper(replace(c[11], 'ß', 'SS')) END AS superpreferencia
FROM cleaned
WHERE valor_requisitorio IS NOT NULL AND (c[6] = '' OR data_apresentacao IS NOT NULL)
