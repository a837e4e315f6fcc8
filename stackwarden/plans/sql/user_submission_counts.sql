SELECT eperson_id, count(item_id) AS num_items
FROM eperson LEFT JOIN item ON submitter_id = eperson_id GROUP BY eperson_id
