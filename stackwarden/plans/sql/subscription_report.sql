-- uses: person_name, collection_label
SELECT link_id AS sub_id, child_id AS usr_id, email, n.firstname, n.lastname, can_log_in,
       parent_id AS coll_id, coll_hdl, coll_name
FROM catalog_link
JOIN eperson ON eperson.eperson_id = child_id
JOIN collection_label ON collection_id = parent_id
LEFT JOIN person_name n ON n.eperson_id = child_id
WHERE link_table = 'subscription'
