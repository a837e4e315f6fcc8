WITH seen AS (
    SELECT host, tool, ts AS last_seen,
           lead(ts) OVER (PARTITION BY host, tool ORDER BY ts) AS next_seen,
           epoch_us(coalesce(next_seen, max(ts) OVER ())) - epoch_us(ts) AS micros
    FROM (SELECT DISTINCT host, tool, ts FROM host_check)
)
SELECT host, tool, last_seen, next_seen, micros // 1000000 AS gap_seconds
FROM seen WHERE micros > 86400000000
