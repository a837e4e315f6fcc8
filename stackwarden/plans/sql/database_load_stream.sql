-- uses: connection_reading
WITH latest AS (
    SELECT date_trunc('hour', ts) AS hour_start, host, last(total ORDER BY ts, check_id) AS total
    FROM connection_reading GROUP BY ALL
)
SELECT hour_start, count(*) AS hosts, sum(total)::BIGINT AS connections,
       count(*) FILTER (total > 65) AS hosts_over_limit
FROM latest GROUP BY hour_start
