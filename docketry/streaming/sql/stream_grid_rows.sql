-- uses: dashboard_rows
SELECT * FROM dashboard_rows
