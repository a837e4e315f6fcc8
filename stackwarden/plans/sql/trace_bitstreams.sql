-- uses: trace_refresh_stream, item_handle
SELECT bitstream_id, coalesce(t.status, 'not_found') AS status, bundle_id, item_id, item_source,
       h.handle, h.url
FROM bitstream
LEFT JOIN trace_refresh_stream t USING (bitstream_id)
LEFT JOIN item_handle h USING (item_id)
WHERE deleted
