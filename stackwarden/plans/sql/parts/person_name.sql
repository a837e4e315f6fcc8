-- uses: field_value
SELECT resource_id AS eperson_id,
       min(text_value) FILTER (field = 'eperson.firstname') AS firstname,
       min(text_value) FILTER (field = 'eperson.lastname') AS lastname,
       count(DISTINCT field) = 2 AS has_both
FROM field_value
WHERE resource_type_id = 7 AND field IN ('eperson.firstname', 'eperson.lastname')
GROUP BY resource_id
