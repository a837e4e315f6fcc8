-- uses: relation_report, collection_items, named_title
SELECT relation_report.*
FROM relation_report JOIN collection_items USING (item_id)
WHERE collection_id = (SELECT min(resource_id) FROM named_title
                       WHERE resource_type_id = 3 AND title = 'Funded Research')
