-- uses: content_file
SELECT item_id, count(*) AS embargoed_files, max(embargo_until) AS embargo_until
FROM content_file WHERE embargo_until IS NOT NULL GROUP BY item_id
