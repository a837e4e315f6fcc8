SELECT entry_id AS metadata_field_id, count(metadata_value_id) AS value_rows,
       count(metadata_value_id) - count(text_value) AS null_values,
       count(DISTINCT text_value) AS distinct_values,
       count(DISTINCT resource_type_id || '/' || resource_id) AS distinct_resources
FROM registry_entry LEFT JOIN metadatavalue ON metadata_field_id = entry_id
WHERE kind = 'field' GROUP BY entry_id
