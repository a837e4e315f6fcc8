-- uses: login_events, failed_login_events, autoregister_events, sword_login_events
SELECT * FROM login_events
UNION ALL SELECT * FROM failed_login_events
UNION ALL SELECT * FROM autoregister_events
UNION ALL SELECT * FROM sword_login_events
