-- uses: last_login_upsert_stream, user_cleanup_report
SELECT eperson_id, email, last_login, num_items, num_groups, num_subs,
       num_items + num_groups + num_subs = 0 AS removable
FROM user_cleanup_report LEFT JOIN last_login_upsert_stream ON account = lower(trim(email, ' '))
WHERE can_log_in IS NOT FALSE AND (last_login >= TIMESTAMP '2024-12-21') IS NOT TRUE
