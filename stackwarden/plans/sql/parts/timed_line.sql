SELECT *, CASE WHEN strftime(try_cast(left(line, 19) AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    = left(line, 19) AND NOT starts_with(line, '0000')
               THEN try_cast(left(line, 19) AS TIMESTAMP) END AS ts
FROM log_line
