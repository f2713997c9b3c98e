-- uses: document_rows
SELECT doc_id, page_no, table_no, row_no,
       c[1] AS ordem, c[2] AS tipo, c[3] AS tribunal, c[4] AS ano, c[5] AS apresentacao, c[6] AS natureza,
       c[7] AS precatorio, c[8] AS valor, c[9] AS data_atualizacao
FROM (SELECT *, [replace(cell, chr(10), ' ') FOR cell IN cells] AS c FROM document_rows)
WHERE court = 'tjac' AND NOT (nth_table = 1 AND nth_row <= 2) AND len(cells) = 9
