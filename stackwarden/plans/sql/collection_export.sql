-- uses: item_handle, item_list
SELECT url AS handle, coalesce(i.listed, '') AS identifiers, child_id AS item_id,
       coalesce(t.listed, '') AS titles
FROM catalog_link
LEFT JOIN item_handle h ON h.item_id = child_id
LEFT JOIN item_list i ON i.item_id = child_id AND i.field = 'dc.identifier'
LEFT JOIN item_list t ON t.item_id = child_id AND t.field = 'dc.title'
WHERE link_table = 'collection2item' AND child_id IS NOT NULL
  AND parent_id IN (SELECT resource_id FROM handle c
                    WHERE c.resource_type_id = 3 AND c.handle = '990001/2')
