-- uses: membership
SELECT eperson_id, p.resource_type_id, action_id, count(DISTINCT p.resource_id) AS resources,
       count(DISTINCT epersongroup_id) AS via_groups
FROM eperson
JOIN membership m USING (eperson_id)
JOIN resourcepolicy p ON m.resource_type_id = 6 AND m.resource_id = epersongroup_id
WHERE (start_date > DATE '2025-01-20') IS NOT TRUE
  AND p.resource_type_id IS NOT NULL AND p.resource_id IS NOT NULL AND action_id IS NOT NULL
GROUP BY ALL
