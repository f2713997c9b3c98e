-- uses: snapshot_folder_reload
SELECT court, entity_code, snapshot_date,
       row_number() OVER (PARTITION BY court, entity_code, snapshot_date ORDER BY line_no) AS record_no,
       array_to_string([if(regexp_matches(f, '[,"\n\r]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
                        FOR f IN [line_no::TEXT, claim_no, nature, filed_on::TEXT, claim_status, amount::TEXT]], ',')
           AS csv_record
FROM snapshot_folder_reload
