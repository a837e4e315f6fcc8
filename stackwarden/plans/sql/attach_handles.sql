-- uses: item_handle
SELECT item_id, handle, url FROM item LEFT JOIN item_handle USING (item_id)
