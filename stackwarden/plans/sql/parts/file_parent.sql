SELECT down.child_id AS bitstream_id, up.parent_id AS item_id
FROM catalog_link down JOIN catalog_link up ON up.child_id = down.parent_id
WHERE down.link_table = 'bundle2bitstream' AND up.link_table = 'item2bundle'
