-- uses: lowered_line
SELECT host, file_name, line_no, line
FROM lowered_line WHERE starts_with(file_name, 'catalina.out') AND lowered LIKE '%startup%load'
