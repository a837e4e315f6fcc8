-- uses: tomcat_startups, permission_errors
WITH attributed AS (
    SELECT host, file_name, line AS error, line_no AS error_no,
           (SELECT max(s.line_no) FROM tomcat_startups s
            WHERE s.host = e.host AND s.file_name = e.file_name
              AND s.line_no < e.line_no) AS line_no
    FROM (SELECT * FROM permission_errors EXCEPT SELECT * FROM tomcat_startups) e
)
SELECT host, file_name, line_no, line, count(error) AS errors,
       arg_min(error, error_no) AS first_error
FROM (SELECT DISTINCT * FROM tomcat_startups) LEFT JOIN attributed USING (host, file_name, line_no)
GROUP BY ALL
