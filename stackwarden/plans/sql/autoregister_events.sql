-- uses: app_line
SELECT host, file_name, line_no, ts, 'autoregister' AS event,
       regexp_extract_all(line, '(?s)^.{19}.*:netid=(.*)$', 1)[1] AS username,
       username IS NOT NULL AS parsed, line
FROM app_line WHERE contains(line, ':autoregister:')
