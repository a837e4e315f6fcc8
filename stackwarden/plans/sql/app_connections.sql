-- uses: output_line
SELECT check_id, host, ts, line_no, regexp_extract_all(line, '[^ \t]+')[6] AS state,
       regexp_extract_all(line, '[^ \t]+')[9] AS process
FROM output_line
WHERE tool = 'netstat' AND contains(line, 'java')
  AND regexp_matches(line, '(^|[^0-9.])10\.2\.3\.4($|[^0-9.])')
