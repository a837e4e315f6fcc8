SELECT resource_type_id, resource_id, min(handle) AS handle,
       'http://hdl.handle.net/' || min(handle) AS url
FROM handle GROUP BY resource_type_id, resource_id
