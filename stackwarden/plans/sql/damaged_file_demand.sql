-- uses: fixity_audit, file_request
SELECT bitstream_id, status AS fixity_status, count(ts) AS requests, min(ts) AS first_request,
       max(ts) AS last_request
FROM fixity_audit LEFT JOIN file_request USING (bitstream_id)
WHERE status <> 'ok' GROUP BY ALL
