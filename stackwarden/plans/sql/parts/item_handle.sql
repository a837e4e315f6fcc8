-- uses: least_handle
SELECT resource_id AS item_id, handle, url FROM least_handle WHERE resource_type_id = 2
