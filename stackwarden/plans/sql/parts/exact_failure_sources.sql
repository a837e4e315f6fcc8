-- uses: app_line
SELECT regexp_extract(line, ':ip_addr=([0-9.]+):', 1) AS ip_addr, count(*) AS failures
FROM (SELECT DISTINCT * FROM app_line WHERE contains(line, ':failed_login:'))
GROUP BY ip_addr HAVING ip_addr <> ''
