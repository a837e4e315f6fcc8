-- uses: holding, collection_label
SELECT collection_id, coll_hdl, coll_name,
       count(*) FILTER (content = 'open') AS open_items,
       count(*) FILTER (content = 'embargoed') AS embargoed_items,
       count(*) FILTER (content = 'none') AS metadata_only_items,
       count(item_id) AS total_items,
       count(*) FILTER (content = 'none' AND accession_year = '2024') AS year_metadata_only,
       count(*) FILTER (content <> 'none' AND accession_year = '2024') AS year_with_content
FROM collection_label LEFT JOIN holding USING (collection_id)
GROUP BY collection_id, coll_hdl, coll_name
