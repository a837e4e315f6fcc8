-- uses: probe_outcome
WITH daily AS (
    SELECT url, ts::DATE AS probe_day, count(*) AS probes, count(*) FILTER (failed) AS failures
    FROM probe_outcome GROUP BY ALL
)
SELECT *, (probes - failures) / probes AS availability,
       (SELECT count(*) FILTER (NOT failed) / count(*) FROM probe_outcome p
        WHERE p.url = daily.url AND ts::DATE BETWEEN probe_day - 6 AND probe_day) AS availability_7d
FROM daily
