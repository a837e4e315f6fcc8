-- uses: user_activity_stream
SELECT DISTINCT host, file_name, line_no, ts, event, lower(trim(username, ' ')) AS account
FROM user_activity_stream WHERE ts IS NOT NULL AND account <> ''
