SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY list_pos NULLS LAST, check_id))::INT
           AS failure_no,
       check_id, host, ts, description, url, timeout_s
FROM (SELECT DISTINCT * FROM host_check WHERE tool = 'probe' AND exit_code <> 0)
