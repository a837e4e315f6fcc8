-- uses: holding, item_value
SELECT grant_ref, count(*) AS total_items,
       count(*) FILTER (content = 'open') AS open_items,
       count(*) FILTER (content = 'embargoed') AS embargoed_items,
       count(*) FILTER (content = 'none') AS metadata_only_items,
       open_items / total_items AS open_share
FROM (SELECT DISTINCT item_id, lower(trim(text_value, ' ')) AS grant_ref
      FROM item_value WHERE field = 'dc.relation')
JOIN holding USING (item_id)
WHERE grant_ref <> ''
GROUP BY grant_ref
