-- uses: field_value
SELECT resource_id AS item_id, field, text_value FROM field_value WHERE resource_type_id = 2
