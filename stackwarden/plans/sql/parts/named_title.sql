-- uses: field_value
SELECT resource_type_id, resource_id, text_value AS title
FROM field_value JOIN named_resource USING (resource_type_id, resource_id)
WHERE field = 'dc.title'
