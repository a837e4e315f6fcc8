-- uses: disk_usage
WITH judged AS (
    SELECT *, pct > CASE mount WHEN '/var' THEN 70 WHEN '/opt' THEN 90 ELSE 80 END AS high
    FROM disk_usage WHERE pct IS NOT NULL
)
SELECT check_id, host, ts, line_no, mount, pct, if(high, 'raised', 'cleared') AS transition
FROM judged
QUALIFY high <> lag(high, 1, false) OVER (PARTITION BY host, mount ORDER BY ts, check_id, line_no)
