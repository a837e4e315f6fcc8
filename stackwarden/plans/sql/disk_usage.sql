-- uses: output_line
WITH split AS (
    SELECT *, regexp_extract_all(replace(line, '%', ''), '[^ \t]+') AS own
    FROM output_line WHERE tool = 'df'
), paired AS (
    SELECT *, lag(own) OVER (PARTITION BY check_id ORDER BY line_no) AS above FROM split
)
SELECT check_id, host, ts, line_no, if(len(own) = 6, own[1], above[1]) AS device, own[-3] AS avail,
       if(regexp_full_match(own[-2], '[0-9]{1,9}'), try_cast(own[-2] AS INT), NULL) AS pct,
       own[-1] AS mount
FROM paired WHERE line_no > 1 AND (len(own) = 6 OR len(own) = 5 AND len(above) = 1)
