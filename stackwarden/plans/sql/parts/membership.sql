SELECT DISTINCT child_id AS eperson_id, resource_type_id, resource_id
FROM catalog_link JOIN named_resource ON resource_id = parent_id
WHERE (link_table, resource_type_id) IN (('epersongroup2eperson', 6), ('subscription', 3))
