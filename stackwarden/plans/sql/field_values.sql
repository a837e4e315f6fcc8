SELECT metadata_value_id, resource_type_id, resource_id, short_id, text_value
FROM metadatavalue JOIN registry_entry ON entry_id = metadata_field_id
WHERE kind = 'field' AND element = 'title' AND qualifier IS NULL
