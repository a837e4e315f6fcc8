-- uses: item_value
SELECT item_id, field, string_agg(text_value, '||' ORDER BY text_value) AS listed
FROM item_value GROUP BY item_id, field
