-- The creditor rows with their tax id, name key and total amount.
-- uses: creditor_list_export
SELECT *, nullif(regexp_extract(replace(cpf_cnpj, '-', ''), '^(\d{11}|\d{14})$'), '') AS tax_id,
       regexp_replace(strip_accents(upper(replace(nome, 'ß', 'SS'))), '[^A-Z0-9]', '', 'g') AS name_key,
       try_cast(regexp_extract(replace(replace(valor_total, 'R$', ''), ',', '.'), $NUMBER, 1) AS DECIMAL(18,2)) AS amount
FROM creditor_list_export
