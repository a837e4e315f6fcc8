-- uses: account_event
SELECT l.host, l.file_name, l.line_no, account, l.ts, count(*) AS recent_failures,
       max(f.ts) AS last_failure
FROM account_event l JOIN account_event f USING (account)
WHERE l.event = 'login' AND f.event = 'failed_login'
  AND f.ts BETWEEN l.ts - INTERVAL 900 SECONDS AND l.ts
GROUP BY ALL HAVING recent_failures >= 3
