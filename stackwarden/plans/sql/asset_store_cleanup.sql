WITH stored AS (
    SELECT *,
           EXISTS (SELECT 1 FROM bitstream b WHERE b.store_path = f.store_path) AS named,
           EXISTS (SELECT 1 FROM bitstream b
                   WHERE b.store_path = f.store_path AND deleted IS NOT TRUE) AS needed
    FROM asset_file f
), compared AS (
    SELECT *, octet_length(file_bytes) AS size_bytes,
           min(store_path) OVER (PARTITION BY file_bytes, needed) AS first_path
    FROM stored
)
SELECT store_path,
       CASE WHEN NOT named THEN 'orphan' WHEN NOT needed THEN 'deleted'
            WHEN size_bytes > 0 AND first_path < store_path THEN 'copy' END AS reason,
       size_bytes, if(reason = 'copy', first_path, NULL) AS kept_path
FROM compared WHERE reason IS NOT NULL
