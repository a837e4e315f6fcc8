-- uses: tomcat_startups, connection_reading
WITH restart AS (
    SELECT DISTINCT host, file_name, line_no, try_strptime(regexp_extract(line,
        '^([A-Z][a-z]{2} \d\d, \d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M) ', 1
    ), '%b %d, %Y %I:%M:%S %p') AS restart_ts
    FROM tomcat_startups WHERE year(restart_ts) > 0
), compared AS (
    SELECT *,
           (SELECT total FROM connection_reading c WHERE c.host = r.host AND ts < restart_ts
            ORDER BY ts DESC, check_id DESC LIMIT 1) AS total_before,
           (SELECT total FROM connection_reading c WHERE c.host = r.host AND ts >= restart_ts
            ORDER BY ts, check_id LIMIT 1) AS total_after
    FROM restart r
)
SELECT *, total_before - total_after AS released FROM compared
