-- uses: app_line
SELECT host, file_name, line_no, ts, 'sword_login' AS event,
       regexp_extract_all(line, '(?s)^.{19}.*Authenticated user: (.*); *$', 1)[1] AS username,
       username IS NOT NULL AS parsed, line
FROM app_line WHERE regexp_matches(line, '(?s)SWORDService.*Authenticated user:')
