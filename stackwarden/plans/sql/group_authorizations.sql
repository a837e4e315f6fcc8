-- uses: resource_names, named_title
SELECT policy_id, resource_id,
       CASE WHEN resource_type_id BETWEEN 0 AND 7
            THEN ['BITSTREAM', 'BUNDLE', 'ITEM', 'COLLECTION', 'COMMUNITY', 'SITE', 'GROUP',
                  'EPERSON'][resource_type_id + 1]
            ELSE 'UNKNOWN_TYPE' END AS resource_type,
       resource_name,
       CASE WHEN action_id BETWEEN 0 AND 11
            THEN ['READ', 'WRITE', 'OBSOLETE (DELETE)', 'ADD', 'REMOVE', 'WORKFLOW_STEP_1',
                  'WORKFLOW_STEP_2', 'WORKFLOW_STEP_3', 'WORKFLOW_ABORT', 'DEFAULT_BITSTREAM_READ',
                  'DEFAULT_ITEM_READ', 'ADMIN'][action_id + 1]
            ELSE 'UNKNOWN_ACTION' END AS action_name,
       'Administrator' AS group_name
FROM resourcepolicy LEFT JOIN resource_names USING (resource_type_id, resource_id)
WHERE epersongroup_id IN (SELECT g.resource_id FROM named_title g
                          WHERE g.resource_type_id = 6 AND title = 'Administrator')
