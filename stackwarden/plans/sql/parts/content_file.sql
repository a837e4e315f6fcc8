-- uses: field_value
SELECT DISTINCT up.parent_id AS item_id, b.bitstream_id,
       (SELECT max(start_date) FROM resourcepolicy p
        WHERE p.resource_type_id = 0 AND p.resource_id = b.bitstream_id
          AND p.start_date > DATE '2025-01-20') AS embargo_until
FROM catalog_link up
JOIN catalog_link down ON down.link_table = 'bundle2bitstream' AND down.parent_id = up.child_id
JOIN bitstream b ON b.bitstream_id = down.child_id
WHERE up.link_table = 'item2bundle' AND up.parent_id IS NOT NULL AND NOT b.deleted
  AND up.child_id IN (SELECT resource_id FROM field_value
                      WHERE resource_type_id = 1 AND field = 'dc.title' AND text_value = 'ORIGINAL')
