-- uses: url_outages, restart_connection_effect, timed_line, disk_alerts, connection_alerts
WITH outage AS (
    SELECT first_check_id, host, url, coalesce(probed_before, started) AS window_start,
           coalesce(recovered, last_failed) AS window_end
    FROM url_outages JOIN (
        SELECT check_id AS first_check_id,
               lag(ts) OVER (PARTITION BY host, url ORDER BY ts, check_id) AS probed_before
        FROM probe_outcome) USING (first_check_id)
), happening (kind, place, ts) AS (
    SELECT 'restart', host, restart_ts FROM restart_connection_effect
    UNION ALL SELECT 'disk', host, ts FROM disk_alerts
    UNION ALL SELECT 'connections', host, ts FROM connection_alerts WHERE warning
    UNION ALL SELECT 'error', host, ts FROM (SELECT DISTINCT * FROM timed_line)
              WHERE regexp_matches(file_name, '^(app|cocoon)\.log')
                AND regexp_matches(line, '(?s)^.{19},[0-9]{3} ERROR ')
)
SELECT outage.*, count(*) FILTER (kind = 'restart') AS restarts,
       count(*) FILTER (kind = 'error') AS error_lines,
       count(*) FILTER (kind = 'disk') AS disk_warnings,
       count(*) FILTER (kind = 'connections') AS connection_warnings
FROM outage LEFT JOIN happening ON place = host AND ts BETWEEN window_start AND window_end
GROUP BY ALL
