-- uses: fixity_audit, trace_refresh_stream, file_parent, item_handle
WITH incident AS (
    SELECT bitstream_id, a.status AS fixity_status, coalesce(t.status, 'not_found') AS trace_status,
           bundle_id,
           coalesce(t.item_id, (SELECT min(p.item_id) FROM file_parent p
                                WHERE p.bitstream_id = a.bitstream_id)) AS item_id
    FROM fixity_audit a LEFT JOIN trace_refresh_stream t USING (bitstream_id)
    WHERE a.status <> 'ok'
)
SELECT incident.*, url, email AS submitter_email
FROM incident
LEFT JOIN item_handle USING (item_id)
LEFT JOIN item USING (item_id)
LEFT JOIN eperson ON eperson_id = submitter_id
