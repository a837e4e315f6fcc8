-- uses: membership, named_title
SELECT eperson_id, count(DISTINCT resource_id) AS num_groups,
       coalesce(string_agg(title, '||' ORDER BY title), '') AS "groups"
FROM eperson
LEFT JOIN (SELECT * FROM membership WHERE resource_type_id = 6) USING (eperson_id)
LEFT JOIN named_title USING (resource_type_id, resource_id)
GROUP BY eperson_id
