-- uses: app_connections, connection_alerts
SELECT check_id, host, ts, 'total' AS dimension, NULL AS label, total AS connections
FROM connection_alerts
UNION ALL SELECT check_id, host, ts, 'state', state, count(*) FROM app_connections GROUP BY ALL
UNION ALL SELECT check_id, host, ts, 'process', process, count(*) FROM app_connections GROUP BY ALL
