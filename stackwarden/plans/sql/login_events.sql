-- uses: app_line
SELECT host, file_name, line_no, ts, 'login' AS event,
       regexp_extract_all(line, '(?s)^.{19}.* @ (.*):session_id=', 1)[1] AS username,
       username IS NOT NULL AS parsed, line
FROM app_line WHERE regexp_matches(line, '(?s)(AuthenticationUtil|PasswordServlet).*:login:')
