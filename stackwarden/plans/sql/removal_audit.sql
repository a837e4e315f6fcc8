-- uses: lifecycle_events, resolve_items
SELECT ts::DATE AS removal_day,
       lower(trim(regexp_extract_all(line, '(?s)^.{19}.* @ (.*):session_id=', 1)[1], ' '))
           AS account,
       owning_collection AS collection_id,
       count(*) AS removals, count(DISTINCT bitstream_id) AS bitstreams
FROM lifecycle_events
JOIN resolve_items r USING (bundle_id)
LEFT JOIN item ON item.item_id = r.item_id
WHERE action = 'remove_bitstream'
GROUP BY ALL
