WITH placed(source_table) AS (
    SELECT 'item' FROM item
    UNION ALL SELECT 'bitstream' FROM bitstream
    UNION ALL SELECT 'eperson' FROM eperson
    UNION ALL SELECT 'handle' FROM handle
    UNION ALL SELECT 'metadatavalue' FROM metadatavalue
    UNION ALL SELECT 'resourcepolicy' FROM resourcepolicy
    UNION ALL
    SELECT CASE resource_type_id WHEN 1 THEN 'bundle' WHEN 3 THEN 'collection'
                WHEN 4 THEN 'community' WHEN 6 THEN 'epersongroup' ELSE 'rejected' END
    FROM named_resource
    UNION ALL
    SELECT if(link_table IN ('community2collection', 'collection2item', 'item2bundle',
                             'bundle2bitstream', 'epersongroup2eperson', 'subscription'),
              link_table, 'rejected')
    FROM catalog_link
    UNION ALL
    SELECT CASE kind WHEN 'field' THEN 'metadatafieldregistry'
                WHEN 'format' THEN 'bitstreamformatregistry' ELSE 'rejected' END
    FROM registry_entry
    UNION ALL
    SELECT 'metadataschemaregistry'
    FROM registry_entry WHERE kind = 'field' AND short_id IS NOT NULL GROUP BY short_id
    UNION ALL
    SELECT 'fileextension'
    FROM (SELECT unnest(extensions) FROM registry_entry WHERE kind = 'format')
)
SELECT name AS source_table, count(source_table) AS row_count
FROM unnest(['item', 'bitstream', 'eperson', 'handle', 'metadatavalue', 'resourcepolicy', 'bundle',
             'collection', 'community', 'epersongroup', 'community2collection', 'collection2item',
             'item2bundle', 'bundle2bitstream', 'epersongroup2eperson', 'subscription',
             'metadatafieldregistry', 'bitstreamformatregistry', 'metadataschemaregistry',
             'fileextension', 'rejected']) AS listed(name)
LEFT JOIN placed ON source_table = name
GROUP BY name
