-- uses: connection_reading
WITH training AS (
    SELECT *, median(total::DOUBLE) OVER (PARTITION BY host) AS baseline
    FROM connection_reading WHERE ts < TIMESTAMP '2025-01-06'
), learned AS (
    SELECT host, baseline, greatest(median(abs(total - baseline)), 1) AS spread
    FROM training GROUP BY host, baseline HAVING count(*) >= 5
)
SELECT check_id, host, ts, total, baseline, spread, (total - baseline) / spread AS score
FROM connection_reading JOIN learned USING (host)
WHERE ts >= TIMESTAMP '2025-01-06' AND abs(score) > 5
