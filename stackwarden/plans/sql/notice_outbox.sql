-- uses: disk_alerts, connection_alerts, url_failures
SELECT 'disk' AS kind, check_id AS source_id, host, ts,
       'WARNING: Disk too full on ' || host || strftime(ts, ' at %Y-%m-%d %H:%M:%S') AS subject,
       count(*) AS findings
FROM disk_alerts GROUP BY ALL
UNION ALL
SELECT 'connections', check_id, host, ts,
       if(warning, 'WARNING: ', '') || 'Database network connections for ' || host, warning::BIGINT
FROM connection_alerts
UNION ALL
SELECT 'url', run_id, host, ts, strftime(ts, 'URL lookup failure(s) on %a %Y-%m-%d %H:%M'), failures
FROM host_check
JOIN (SELECT run_id, count(*) AS failures FROM url_failures GROUP BY 1) USING (run_id)
WHERE tool = 'probe'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts, check_id) = 1
