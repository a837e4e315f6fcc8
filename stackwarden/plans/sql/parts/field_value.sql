SELECT v.*, f.short_id || '.' || f.element || coalesce('.' || f.qualifier, '') AS field
FROM metadatavalue v
JOIN registry_entry f ON f.kind = 'field' AND f.entry_id = v.metadata_field_id
