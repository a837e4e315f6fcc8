-- uses: item_value
SELECT item_id, min(left(text_value, 4)) AS accession_year
FROM item_value
WHERE field = 'dc.date.accessioned' AND item_id IS NOT NULL AND text_value IS NOT NULL
GROUP BY item_id
