-- uses: content_file
SELECT item_id, count(*) AS content_files FROM content_file GROUP BY item_id
