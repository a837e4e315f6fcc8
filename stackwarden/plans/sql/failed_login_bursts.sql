-- uses: account_event
WITH marked AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY account ORDER BY ts) <= INTERVAL 600 SECONDS)
              IS NOT TRUE AS opens
    FROM account_event WHERE event = 'failed_login'
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account ORDER BY ts) AS burst FROM marked
)
SELECT account, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS failures,
       count(DISTINCT host) AS hosts,
       EXISTS (SELECT 1 FROM eperson WHERE lower(trim(email, ' ')) = account) AS known_account
FROM numbered GROUP BY account, burst HAVING failures >= 5
