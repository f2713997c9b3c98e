-- uses: run_dispatch, tjsp_listing_export
SELECT file_name, row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no, row_no) AS record_no,
       processo_depre, natureza, protocolo, numero_ordem, data_ensejo, superpreferencia, valor_pago, saldo
FROM tjsp_listing_export JOIN run_dispatch USING (doc_id)
WHERE run_status = 'READY' AND entity_code = '1'
  AND NOT regexp_matches(concat(processo_depre, natureza, protocolo, numero_ordem, data_ensejo, superpreferencia),
                         $BEYOND_LATIN1)
