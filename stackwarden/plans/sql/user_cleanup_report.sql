-- uses: person_names, user_submission_counts, user_groups, user_subscriptions
SELECT eperson_id, email, can_log_in, netid,
       CASE WHEN length(password) < 32 THEN 'short_pwh' WHEN length(password) < 128 THEN 'norm_pwh'
            WHEN password IS NOT NULL THEN 'long_pwh' END AS pw_hash,
       num_items, n.firstname, n.lastname, num_groups, num_subs, "groups", subscriptions
FROM eperson
JOIN person_names n USING (eperson_id)
JOIN user_submission_counts USING (eperson_id)
JOIN user_groups USING (eperson_id)
JOIN user_subscriptions USING (eperson_id)
