-- uses: fixity_audit
SELECT bitstream_id, damaged.store_path, status AS fixity_status, count(file_bytes) AS copies,
       min(intact.store_path) AS source_path,
       CASE WHEN NOT regexp_full_match(coalesce(expected_checksum, ''), '[0-9a-fA-F]{32}')
            THEN 'no_checksum' WHEN copies > 0 THEN 'copy' ELSE 'backup' END AS remedy
FROM fixity_audit damaged LEFT JOIN asset_file intact ON md5(file_bytes) = lower(expected_checksum)
WHERE status <> 'ok' AND deleted IS NOT TRUE
GROUP BY bitstream_id, damaged.store_path, status, expected_checksum
