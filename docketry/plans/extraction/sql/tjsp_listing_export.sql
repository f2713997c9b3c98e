-- uses: tjsp_body_cells, sparse_column_profile
WITH named_columns AS (
    SELECT * FROM sparse_column_profile QUALIFY count(new_col_no) OVER (PARTITION BY doc_id, page_no, table_no) = 8
), wide AS (
    SELECT doc_id, page_no, table_no, row_no,
           max(cell_text) FILTER (new_col_no = 0) AS processo_depre,
           max(cell_text) FILTER (new_col_no = 1) AS natureza,
           max(cell_text) FILTER (new_col_no = 2) AS protocolo,
           max(cell_text) FILTER (new_col_no = 3) AS numero_ordem,
           max(cell_text) FILTER (new_col_no = 4) AS data_ensejo,
           max(cell_text) FILTER (new_col_no = 5) AS superpreferencia,
           coalesce(max(cell_text) FILTER (new_col_no = 6), '0') AS paid,
           coalesce(max(cell_text) FILTER (new_col_no = 7), '0') AS owed
    FROM tjsp_body_cells JOIN named_columns USING (doc_id, page_no, table_no, col_no)
    GROUP BY ALL
)
SELECT * EXCLUDE (paid, owed),
       try_cast(regexp_extract(translate(paid, ',.', '.'), $NUMBER, 1) AS DECIMAL(18,2)) AS valor_pago,
       try_cast(regexp_extract(translate(owed, ',.', '.'), $NUMBER, 1) AS DECIMAL(18,2)) AS saldo
FROM wide
WHERE valor_pago IS NOT NULL AND saldo IS NOT NULL
