-- uses: field_value, named_title
WITH candidate(lookup, resource_type_id, resource_id) AS (
    SELECT split_part(field, '.', 2), resource_type_id, resource_id
    FROM field_value WHERE field IN ('dc.title', 'eperson.firstname', 'eperson.lastname')
    UNION ALL SELECT 'handle', resource_type_id, resource_id FROM handle
    UNION ALL
    SELECT 'parent', CASE link_table WHEN 'community2collection' THEN 3 WHEN 'item2bundle' THEN 1
                                     WHEN 'bundle2bitstream' THEN 0 END, child_id
    FROM catalog_link
    UNION ALL
    SELECT 'shared_title', 3, own.resource_id
    FROM named_title own JOIN named_title other USING (resource_type_id, title)
    WHERE resource_type_id = 3 GROUP BY own.resource_id, other.resource_id
)
SELECT *, count(*) AS row_count
FROM candidate WHERE resource_type_id IS NOT NULL AND resource_id IS NOT NULL
GROUP BY ALL HAVING row_count > 1
