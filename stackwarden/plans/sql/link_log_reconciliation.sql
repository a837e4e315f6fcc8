-- uses: ranked_event
WITH latest AS (
    SELECT *, EXISTS (SELECT 1 FROM catalog_link
                      WHERE link_table = 'bundle2bitstream' AND parent_id = bundle_id
                        AND child_id = bitstream_id) AS linked
    FROM ranked_event WHERE action IN ('link', 'remove_bitstream')
    QUALIFY log_rank = max(log_rank) OVER (PARTITION BY bundle_id, bitstream_id)
)
SELECT bundle_id, bitstream_id, if(linked, 'stale_link', 'missing_link') AS finding,
       host, file_name, line_no
FROM latest WHERE linked = (action = 'remove_bitstream')
