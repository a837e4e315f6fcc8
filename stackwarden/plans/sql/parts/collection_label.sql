-- uses: least_handle, named_title
SELECT resource_id AS collection_id, min(handle) AS coll_hdl, min(title) AS coll_name
FROM named_resource
LEFT JOIN least_handle USING (resource_type_id, resource_id)
LEFT JOIN named_title USING (resource_type_id, resource_id)
WHERE resource_type_id = 3
GROUP BY resource_id
