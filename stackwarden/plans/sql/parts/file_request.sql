-- uses: app_line
SELECT DISTINCT host, file_name, line_no, ts,
       try_cast(regexp_extract(line, ':view_bitstream:bitstream_id=([0-9]+)$', 1) AS BIGINT)
           AS bitstream_id,
       lower(trim(regexp_extract(line, '(?s)^.{19}.* @ (.*):session_id=', 1), ' ')) AS account
FROM app_line WHERE ts IS NOT NULL AND bitstream_id IS NOT NULL
