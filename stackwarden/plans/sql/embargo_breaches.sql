-- uses: file_request
WITH dated AS (
    SELECT *, (SELECT max(start_date) FROM resourcepolicy
               WHERE resource_type_id = 0 AND resource_id = bitstream_id) AS embargo_until
    FROM file_request WHERE account = 'anonymous'
)
SELECT bitstream_id, embargo_until, count(*) AS requests, min(ts) AS first_request,
       max(ts) AS last_request
FROM dated WHERE ts::DATE < embargo_until GROUP BY ALL
