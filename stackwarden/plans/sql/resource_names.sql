-- uses: named_title
WITH title AS (
    SELECT resource_type_id AS type, resource_id AS id, min(title) AS label
    FROM named_title GROUP BY ALL
), collections AS (
    SELECT c.id, min(c.label || ' {' || above.label || '}') AS label
    FROM title c
    JOIN catalog_link ON link_table = 'community2collection' AND child_id = c.id
    JOIN title above ON above.type = 4 AND above.id = parent_id
    WHERE c.type = 3 GROUP BY c.id
), items AS (
    SELECT item_id AS id, '<<' || label || '>>' AS label
    FROM item JOIN collections ON id = owning_collection
), bundles AS (
    SELECT child_id AS id, label
    FROM catalog_link JOIN items ON id = parent_id WHERE link_table = 'item2bundle'
), files AS (
    SELECT child_id AS id, label
    FROM catalog_link JOIN bundles ON id = parent_id WHERE link_table = 'bundle2bitstream'
), labels AS (
    SELECT * FROM title WHERE type IN (4, 6)
    UNION ALL SELECT 3, * FROM collections
    UNION ALL SELECT 2, * FROM items
    UNION ALL SELECT 1, * FROM bundles
    UNION ALL SELECT 0, * FROM files
    UNION ALL SELECT 7, eperson_id, email FROM eperson
)
SELECT resource_type_id, resource_id, min(label) AS resource_name
FROM resourcepolicy LEFT JOIN labels ON type = resource_type_id AND id = resource_id
WHERE resource_type_id IS NOT NULL AND resource_id IS NOT NULL
GROUP BY resource_type_id, resource_id
