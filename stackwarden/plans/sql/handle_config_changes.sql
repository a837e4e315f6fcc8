-- uses: timed_line
WITH startup AS (
    SELECT DISTINCT host, file_name, line_no, ts,
           trim(substring(line, strpos(line, ' @ Loading ') + 11), ' ') AS loaded
    FROM timed_line
    WHERE starts_with(file_name, 'handle-plugin.log') AND contains(line, ' @ Loading ')
      AND ts IS NOT NULL
)
SELECT *, lag(loaded) OVER (PARTITION BY host ORDER BY ts, file_name, line_no) AS previous_loaded
FROM startup QUALIFY loaded IS DISTINCT FROM previous_loaded
