-- uses: dashboard_rows
SELECT * EXCLUDE (batch_no) FROM dashboard_rows
