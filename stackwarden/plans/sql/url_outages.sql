-- uses: probe_outcome
WITH counted AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_time AS successes_so_far,
           lead(ts) OVER in_time AS next_ts
    FROM probe_outcome WINDOW in_time AS (PARTITION BY host, url ORDER BY ts, check_id)
)
SELECT first(check_id ORDER BY ts, check_id) AS first_check_id, host, url, min(ts) AS started,
       max(ts) AS last_failed, last(next_ts ORDER BY ts, check_id) AS recovered,
       count(*) AS failures
FROM counted WHERE failed GROUP BY host, url, successes_so_far
