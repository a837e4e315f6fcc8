-- uses: duplicate_account_clusters
WITH member AS (
    SELECT eperson_id AS old_eperson_id,
           first(eperson_id) OVER (PARTITION BY cluster_id
                                   ORDER BY can_log_in IS FALSE, eperson_id) AS new_eperson_id
    FROM duplicate_account_clusters JOIN eperson USING (eperson_id)
), link AS (
    SELECT * FROM catalog_link JOIN member ON old_eperson_id = child_id
    WHERE link_table IN ('epersongroup2eperson', 'subscription')
), dependent (source_table, row_id, old_eperson_id, outcome) AS (
    SELECT 'eperson', eperson_id, eperson_id, 'dropped' FROM eperson
    UNION ALL SELECT 'item', item_id, submitter_id, 'moved' FROM item
    UNION ALL SELECT 'metadatavalue', metadata_value_id, resource_id, 'dropped'
              FROM metadatavalue WHERE resource_type_id = 7
    UNION ALL SELECT 'resourcepolicy', policy_id, resource_id, 'dropped'
              FROM resourcepolicy WHERE resource_type_id = 7
    UNION ALL SELECT link_table, link_id, child_id, if(EXISTS (
                  FROM link b
                  WHERE b.link_table = a.link_table AND b.parent_id = a.parent_id
                    AND b.new_eperson_id = a.new_eperson_id
                    AND (b.child_id = b.new_eperson_id OR b.link_id < a.link_id)
              ), 'dropped', 'moved') FROM link a
)
SELECT source_table, row_id, old_eperson_id, new_eperson_id, outcome
FROM dependent JOIN member USING (old_eperson_id) WHERE old_eperson_id <> new_eperson_id
