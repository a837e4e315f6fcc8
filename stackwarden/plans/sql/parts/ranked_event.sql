-- uses: lifecycle_events
SELECT *, row_number() OVER (ORDER BY file_name, host, line_no) AS log_rank FROM lifecycle_events
