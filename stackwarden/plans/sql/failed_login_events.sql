-- uses: app_line
SELECT host, file_name, line_no, ts, 'failed_login' AS event,
       regexp_extract_all(line, '(?s)^.{19}.*:email=([^,]*)', 1)[1] AS username,
       username IS NOT NULL AS parsed, line
FROM app_line WHERE contains(line, ':failed_login:')
