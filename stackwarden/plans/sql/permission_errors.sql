-- uses: lowered_line
SELECT host, file_name, line_no, line FROM lowered_line WHERE contains(lowered, 'permission')
