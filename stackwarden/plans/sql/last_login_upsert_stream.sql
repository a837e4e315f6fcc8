-- uses: account_event
SELECT account, count(*) AS logins, min(ts) AS first_login, max(ts) AS last_login,
       last(host ORDER BY ts, file_name, host, line_no, event) AS last_host,
       last(event ORDER BY ts, file_name, host, line_no, event) AS last_event
FROM account_event WHERE event IN ('login', 'sword_login') GROUP BY account
