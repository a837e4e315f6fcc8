SELECT resource_type_id, resource_id,
       if(entry_id IS NULL, NULL, concat_ws('.', short_id, element, qualifier)) AS field_name,
       text_value
FROM metadatavalue LEFT JOIN registry_entry ON kind = 'field' AND entry_id = metadata_field_id
WHERE resource_type_id = 2
UNION ALL
SELECT resource_type_id, resource_id, 'dc.title', name FROM named_resource WHERE name IS NOT NULL
UNION ALL
SELECT 7, eperson_id, 'eperson.firstname', firstname FROM eperson WHERE firstname IS NOT NULL
UNION ALL
SELECT 7, eperson_id, 'eperson.lastname', lastname FROM eperson WHERE lastname IS NOT NULL
