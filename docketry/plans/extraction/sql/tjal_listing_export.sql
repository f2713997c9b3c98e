-- uses: document_rows
SELECT doc_id, page_no, table_no, row_no,
       c[1] AS ordem, c[2] AS numero_precatorio, c[3] AS recebimento, c[4] AS horario_recebimento, c[5] AS natureza,
       c[6] AS orcamento, c[7] AS processo_origem,
       regexp_replace(translate(replace(c[8], 'R$', ''), ',.', '.'), $PADDING, '', 'g') AS valor_atualizado,
       c[9] AS atualizado_ate, c[10] AS tipo
FROM (SELECT *, [regexp_replace(replace(cell, chr(10), ''), $PADDING, '', 'g') FOR cell IN cells] AS c
      FROM document_rows)
WHERE court = 'tjal' AND len(cells) = 10
  AND cells[1] IS DISTINCT FROM '' AND cells[1] IS DISTINCT FROM 'N°' AND cells[2] IS NOT NULL
