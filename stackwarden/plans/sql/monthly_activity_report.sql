-- uses: user_activity_stream
SELECT host, file_name, line_no, event,
       coalesce(left(line, 19) || ' ' || event || ' ' || username, line) AS report_line
FROM user_activity_stream WHERE starts_with(file_name, 'app.log.2025-01')
