-- uses: named_processes, creditor_table_rows
SELECT process_id, row_no, process_name, c[1] AS nome, c[2] AS cpf_cnpj, c[3] AS classe, c[4] AS valor_total,
       c[7] AS fgts_corrente, c[9] AS fgts_rescisorio, c[11] AS iliquido, c[13] AS liquido
FROM creditor_table_rows JOIN named_processes USING (process_id) ANTI JOIN process_docs USING (process_id)
WHERE href <> '' AND process_name IS NOT NULL AND len(c) = 13
