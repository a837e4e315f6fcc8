SELECT bitstream_id, deleted, store_path, checksum AS expected_checksum,
       md5(file_bytes) AS actual_checksum,
       CASE WHEN file_bytes IS NULL THEN 'missing' WHEN lower(checksum) = actual_checksum THEN 'ok'
            ELSE 'changed' END AS status
FROM bitstream LEFT JOIN asset_file USING (store_path)
