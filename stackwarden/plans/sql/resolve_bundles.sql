-- uses: ranked_event
WITH clue AS (
    SELECT bitstream_id, list(DISTINCT action) AS actions,
           arg_max(bundle_id, log_rank) FILTER (action = 'remove_bitstream') AS removed_from,
           arg_max(bundle_id, log_rank) FILTER (action = 'link') AS linked_to
    FROM ranked_event WHERE bitstream_id IS NOT NULL GROUP BY bitstream_id
)
SELECT bitstream_id,
       CASE WHEN 'remove_bitstream' IN actions THEN 'removed'
            WHEN 'update_bitstream' IN actions
                THEN if('link' IN actions, 'updated', 'updated_no_bundle')
            WHEN 'set_logo' IN actions THEN 'logo' ELSE 'not_found' END AS status,
       CASE status WHEN 'removed' THEN removed_from WHEN 'updated' THEN linked_to END AS bundle_id
FROM clue
