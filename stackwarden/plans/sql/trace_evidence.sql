-- uses: resolve_bundles, ranked_event
WITH traced AS (
    SELECT resolve_bundles.* FROM resolve_bundles JOIN bitstream USING (bitstream_id) WHERE deleted
), own AS (
    SELECT bitstream_id, CASE
        WHEN status = 'removed' AND action = 'remove_bitstream' THEN 'removal'
        WHEN status LIKE 'updated%' AND action = 'update_bitstream' THEN 'update'
        WHEN status = 'updated' AND action = 'link'
             AND log_rank = max(log_rank) OVER (PARTITION BY bitstream_id, action) THEN 'link'
        WHEN status = 'logo' AND action = 'set_logo' THEN 'logo'
        WHEN status = 'logo' AND action = 'delete_bitstream' THEN 'deletion'
    END AS evidence, host, file_name, line_no, line
    FROM traced JOIN ranked_event USING (bitstream_id)
)
SELECT * FROM own WHERE evidence IS NOT NULL
UNION ALL
SELECT traced.bitstream_id, 'bundle', host, file_name, line_no, line
FROM traced JOIN ranked_event USING (bundle_id)
WHERE action IN ('add_bundle', 'remove_bundle')
QUALIFY log_rank = max(log_rank) OVER (PARTITION BY bundle_id)
