SELECT check_id, host, ts, tool, generate_subscripts(lines, 1)::INT AS line_no,
       unnest(lines) AS line
FROM (SELECT DISTINCT *, string_split(stdout_text, chr(10)) AS lines FROM host_check)
