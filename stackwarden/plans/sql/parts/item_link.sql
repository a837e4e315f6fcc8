-- uses: item_value
SELECT DISTINCT field, item_id AS a, resource_id AS b
FROM item_value JOIN handle ON resource_type_id = 2 AND text_value = 'hdl:' || handle.handle
WHERE a <> b AND a IN (SELECT item_id FROM item) AND b IN (SELECT item_id FROM item)
