-- uses: connection_alerts
SELECT check_id, host, ts, total
FROM connection_alerts WHERE check_id IN (SELECT check_id FROM host_check WHERE exit_code = 0)
