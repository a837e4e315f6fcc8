SELECT link_id, parent_id AS collection_id, child_id AS item_id,
       owning_collection <> parent_id AS is_mapped
FROM catalog_link LEFT JOIN item ON item.item_id = child_id
WHERE link_table = 'collection2item' AND parent_id IS NOT NULL AND child_id IS NOT NULL
  AND withdrawn IS NOT TRUE
