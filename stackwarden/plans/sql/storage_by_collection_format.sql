-- uses: file_parent
WITH held AS (
    SELECT DISTINCT bitstream_id, owning_collection AS collection_id, bitstream_format_id,
           size_bytes, support_level
    FROM bitstream
    JOIN file_parent USING (bitstream_id)
    JOIN item USING (item_id)
    LEFT JOIN registry_entry ON kind = 'format' AND entry_id = bitstream_format_id
    WHERE NOT deleted AND owning_collection IS NOT NULL
)
SELECT ['detail', 'collection', 'format', 'total'][grouping(collection_id, bitstream_format_id) + 1]
           AS scope,
       collection_id, bitstream_format_id, count(*) AS files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (support_level IS DISTINCT FROM 2) AS unsupported_files
FROM held GROUP BY CUBE (collection_id, bitstream_format_id)
