-- uses: membership, named_title
SELECT eperson_id, count(DISTINCT resource_id) AS num_subs,
       coalesce(string_agg(title, '||' ORDER BY title), '') AS subscriptions
FROM eperson
LEFT JOIN (SELECT * FROM membership WHERE resource_type_id = 3) USING (eperson_id)
LEFT JOIN named_title USING (resource_type_id, resource_id)
GROUP BY eperson_id
