-- uses: app_connections
SELECT check_id, host, ts, count(line_no) AS total, 55 AS expected, 67 AS expected_server,
       total > 65 AS warning
FROM (SELECT DISTINCT check_id, host, ts FROM host_check WHERE tool = 'netstat')
LEFT JOIN app_connections USING (check_id, host, ts)
GROUP BY check_id, host, ts
