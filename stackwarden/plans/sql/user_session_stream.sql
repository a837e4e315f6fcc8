-- uses: app_line
WITH seen AS (
    SELECT DISTINCT *, regexp_extract(line, ':session_id=([^:]+):', 1) AS session_id
    FROM app_line WHERE ts IS NOT NULL AND session_id <> ''
), marked AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts) <= INTERVAL 1800 SECONDS)
              IS NOT TRUE AS opens
    FROM seen
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY session_id ORDER BY ts) AS visit FROM marked
)
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS line_count,
       bool_or(contains(line, ':login:')) AS logged_in
FROM numbered GROUP BY session_id, visit
