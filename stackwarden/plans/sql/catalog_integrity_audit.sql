WITH link_end(source_table, column_name, target) AS (
    VALUES ('community2collection', 'parent_id', '4'), ('community2collection', 'child_id', '3'),
           ('collection2item', 'parent_id', '3'), ('collection2item', 'child_id', '2'),
           ('item2bundle', 'parent_id', '2'), ('item2bundle', 'child_id', '1'),
           ('bundle2bitstream', 'parent_id', '1'), ('bundle2bitstream', 'child_id', '0'),
           ('epersongroup2eperson', 'parent_id', '6'), ('epersongroup2eperson', 'child_id', '7'),
           ('subscription', 'parent_id', '3'), ('subscription', 'child_id', '7')
), audited(source_table, column_name) AS (
    SELECT source_table, column_name FROM link_end
    UNION ALL
    VALUES ('item', 'submitter_id'), ('item', 'owning_collection'),
           ('bitstream', 'bitstream_format_id'), ('handle', 'resource_id'),
           ('metadatavalue', 'resource_id'), ('metadatavalue', 'metadata_field_id'),
           ('resourcepolicy', 'resource_id'), ('resourcepolicy', 'epersongroup_id')
), pointer(source_table, column_name, target, id) AS (
    SELECT source_table, column_name, target, if(column_name = 'parent_id', parent_id, child_id)
    FROM catalog_link JOIN link_end ON source_table = link_table
    UNION ALL SELECT 'item', 'submitter_id', '7', submitter_id FROM item
    UNION ALL SELECT 'item', 'owning_collection', '3', owning_collection FROM item
    UNION ALL SELECT 'bitstream', 'bitstream_format_id', 'format', bitstream_format_id
              FROM bitstream
    UNION ALL SELECT 'handle', 'resource_id', resource_type_id::TEXT, resource_id FROM handle
    UNION ALL SELECT 'metadatavalue', 'resource_id', resource_type_id::TEXT, resource_id
              FROM metadatavalue
    UNION ALL SELECT 'metadatavalue', 'metadata_field_id', 'field', metadata_field_id
              FROM metadatavalue
    UNION ALL SELECT 'resourcepolicy', 'resource_id', resource_type_id::TEXT, resource_id
              FROM resourcepolicy
    UNION ALL SELECT 'resourcepolicy', 'epersongroup_id', '6', epersongroup_id FROM resourcepolicy
), present(target, id, found) AS (
    SELECT resource_type_id::TEXT, resource_id, true
    FROM named_resource WHERE resource_type_id IN (1, 3, 4, 6)
    UNION ALL SELECT '0', bitstream_id, true FROM bitstream
    UNION ALL SELECT '2', item_id, true FROM item
    UNION ALL SELECT '7', eperson_id, true FROM eperson
    UNION ALL SELECT kind, entry_id, true FROM registry_entry WHERE kind IN ('field', 'format')
), judged AS (
    SELECT source_table, column_name,
           CASE WHEN id IS NULL THEN 'null' WHEN found OR target = '5' THEN 'ok'
                ELSE 'dangling' END AS verdict
    FROM pointer LEFT JOIN present USING (target, id)
)
SELECT source_table, column_name, count(verdict) AS total_rows,
       count(*) FILTER (verdict = 'null') AS null_refs,
       count(*) FILTER (verdict = 'dangling') AS dangling_refs
FROM audited LEFT JOIN judged USING (source_table, column_name)
GROUP BY source_table, column_name
