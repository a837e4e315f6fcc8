-- uses: item_handle
SELECT item_id, owning_collection, handle, url
FROM item JOIN item_handle USING (item_id)
WHERE in_archive AND NOT withdrawn
  AND owning_collection IN (SELECT resource_id FROM named_resource WHERE resource_type_id = 3)
