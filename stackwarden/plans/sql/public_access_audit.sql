-- uses: content_file, published_items, named_title
WITH judged AS (
    SELECT item_id, bitstream_id, owning_collection AS collection_id, withdrawn,
           embargo_until IS NOT NULL AS embargoed,
           item_id IN (SELECT item_id FROM published_items) AS published,
           (SELECT min(policy_id) FROM resourcepolicy p
            WHERE p.resource_type_id = 0 AND p.resource_id = bitstream_id AND action_id = 0
              AND (start_date IS NULL OR start_date <= DATE '2025-01-20')
              AND epersongroup_id IN (SELECT resource_id FROM named_title
                                      WHERE resource_type_id = 6 AND title = 'Anonymous')
           ) AS policy_id
    FROM content_file JOIN item USING (item_id)
)
SELECT item_id, bitstream_id, collection_id,
       CASE WHEN policy_id IS NULL THEN if(published AND NOT embargoed, 'closed', NULL)
            WHEN withdrawn THEN 'withdrawn_public'
            WHEN NOT published THEN 'unpublished_public'
            WHEN embargoed THEN 'embargo_bypassed' END AS finding,
       policy_id
FROM judged WHERE finding IS NOT NULL
