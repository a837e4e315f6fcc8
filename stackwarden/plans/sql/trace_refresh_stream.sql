-- uses: resolve_bundles, resolve_items, item_handle
SELECT bitstream_id, if(bundle_id IS NOT NULL AND item_id IS NULL, 'no_item', b.status) AS status,
       bundle_id, item_id, item_source, url
FROM resolve_bundles b
LEFT JOIN resolve_items USING (bundle_id)
LEFT JOIN item_handle USING (item_id)
