-- uses: disk_usage
WITH reading AS (
    SELECT *, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY host, mount)) / 86400e6 AS day
    FROM disk_usage WHERE pct IS NOT NULL
)
SELECT host, mount, count(*) AS readings, max(ts) AS last_ts,
       if(abs(regr_slope(pct, day)) <= 1e-9, 0, regr_slope(pct, day)) AS pct_per_day,
       regr_intercept(pct, day) AS fitted_pct,
       if(pct_per_day > 0.01, greatest((100 - fitted_pct) / pct_per_day, 0), NULL) AS days_to_full
FROM reading GROUP BY host, mount HAVING count(DISTINCT ts) >= 3
