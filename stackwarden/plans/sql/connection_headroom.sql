-- uses: connection_reading
WITH latest AS (
    SELECT moment.ts, last(earlier.total ORDER BY earlier.ts, earlier.check_id) AS held
    FROM (SELECT DISTINCT ts FROM connection_reading) moment
    JOIN connection_reading earlier ON earlier.ts BETWEEN moment.ts - INTERVAL 1 DAY AND moment.ts
    GROUP BY moment.ts, earlier.host
)
SELECT check_id, host, ts, total, server_total, 97 - server_total AS headroom,
       CASE WHEN server_total > 97 THEN 'over' WHEN server_total >= 92 THEN 'at_risk'
            ELSE 'ok' END AS server_level,
       CASE WHEN total + 12 > 97 THEN 'over' WHEN total + 12 >= 92 THEN 'at_risk'
            ELSE 'ok' END AS host_level
FROM connection_reading
JOIN (SELECT ts, sum(held)::BIGINT + 12 AS server_total FROM latest GROUP BY ts) USING (ts)
