-- uses: item_value, item_handle, collection_label
SELECT v.item_id, url AS handle, field AS dc_field, text_value AS dc_value,
       (SELECT min(t.text_value) FROM item_value t
        WHERE t.item_id = v.item_id AND t.field = 'dc.title') AS item_title,
       coll_name AS owning_collection_name, email AS submitter_email
FROM item_value v
LEFT JOIN item_handle USING (item_id)
LEFT JOIN item USING (item_id)
LEFT JOIN collection_label ON collection_id = owning_collection
LEFT JOIN eperson ON eperson_id = submitter_id
WHERE field = 'dc.relation'
