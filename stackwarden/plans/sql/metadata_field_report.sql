-- uses: field_value
SELECT handle.handle, field AS field_name, text_value AS field_value
FROM field_value JOIN handle USING (resource_type_id, resource_id)
WHERE field = 'dc.contributor.advisor'
