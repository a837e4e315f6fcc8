-- uses: account_event
SELECT period, count(DISTINCT account) AS active_users
FROM (SELECT account, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period
      FROM account_event WHERE event IN ('login', 'sword_login'))
GROUP BY period
