-- uses: account_event
WITH counted AS (
    SELECT account, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5])) AS period_start
    FROM account_event WHERE event = 'failed_login'
)
SELECT account, period_start, period_start + INTERVAL 10 MINUTES AS period_end, count(*) AS failures
FROM counted GROUP BY account, period_start HAVING failures >= 5
