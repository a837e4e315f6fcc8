-- uses: item_value
SELECT item_id, text_value AS title
FROM item_value JOIN item USING (item_id) WHERE field = 'dc.title'
