SELECT DISTINCT check_id, host, url, ts, exit_code <> 0 AS failed
FROM host_check WHERE tool = 'probe' AND url IS NOT NULL AND exit_code IS NOT NULL
