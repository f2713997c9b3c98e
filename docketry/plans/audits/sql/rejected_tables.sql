-- uses: tjsp_tables, sparse_column_profile
SELECT doc_id, page_no, table_no, if(header_row IS NULL, 'HEADER_NOT_FOUND', 'WIDTH_MISMATCH') AS reason,
       kept_columns, raw_rows, raw_columns
FROM tjsp_tables
LEFT JOIN (SELECT doc_id, page_no, table_no, count(new_col_no)::INT AS kept_columns
           FROM sparse_column_profile GROUP BY ALL) USING (doc_id, page_no, table_no)
WHERE kept_columns IS DISTINCT FROM 8
