-- uses: account_event
WITH registered AS (
    SELECT account AS netid, count(*) AS registrations, min(ts) AS first_registered,
           (SELECT min(eperson_id) FROM eperson e
            WHERE lower(trim(e.netid, ' ')) = account) AS eperson_id
    FROM account_event WHERE event = 'autoregister' GROUP BY account
)
SELECT registered.*,
       (SELECT count(*) FROM account_event
        WHERE event = 'login' AND account = lower(trim(email, ' '))
          AND ts >= first_registered) AS logins_since
FROM registered LEFT JOIN eperson USING (eperson_id)
