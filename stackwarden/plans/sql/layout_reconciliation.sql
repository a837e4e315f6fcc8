-- uses: named_title, person_name, content_file
WITH old_content AS (
    SELECT up.parent_id AS item_id, p.start_date AS embargo_until
    FROM catalog_link up
    JOIN named_resource n ON n.resource_type_id = 1 AND n.resource_id = up.child_id
    JOIN catalog_link down ON down.link_table = 'bundle2bitstream' AND down.parent_id = up.child_id
    JOIN bitstream ON bitstream_id = down.child_id
    LEFT JOIN resourcepolicy p ON p.resource_type_id = 0 AND p.resource_id = bitstream_id
                              AND p.start_date > DATE '2025-01-20'
    WHERE up.link_table = 'item2bundle' AND n.name = 'ORIGINAL' AND NOT deleted
), compared (resource_type_id, resource_id, aspect, old_value, new_value) AS (
    SELECT resource_type_id, resource_id, 'title', name, min(title)
    FROM named_resource LEFT JOIN named_title USING (resource_type_id, resource_id)
    WHERE resource_type_id IN (1, 3, 4, 6) GROUP BY ALL
    UNION ALL
    SELECT 7, eperson_id, unnest(['firstname', 'lastname']), unnest([e.firstname, e.lastname]),
           unnest([n.firstname, n.lastname])
    FROM eperson e LEFT JOIN person_name n USING (eperson_id)
    UNION ALL
    SELECT 2, item_id, 'content',
           (SELECT CASE WHEN count(embargo_until) > 0 THEN 'embargoed' WHEN count(*) > 0 THEN 'open'
                        ELSE 'metadata_only' END FROM old_content f WHERE f.item_id = item.item_id),
           (SELECT CASE WHEN count(embargo_until) > 0 THEN 'embargoed' WHEN count(*) > 0 THEN 'open'
                        ELSE 'metadata_only' END FROM content_file f WHERE f.item_id = item.item_id)
    FROM item
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
