-- uses: disk_usage
SELECT check_id, host, ts, line_no, mount, pct,
       CASE mount WHEN '/var' THEN 70 WHEN '/opt' THEN 90 ELSE 80 END AS threshold,
       format('WARNING: {} is {}% full ({} available)', mount, pct, avail) AS message
FROM disk_usage WHERE pct > threshold
