-- uses: published_items, items_with_content, embargoed_items, accession_years
SELECT item_id, owning_collection AS collection_id, accession_year, embargo_until,
       CASE WHEN embargo_until IS NOT NULL THEN 'embargoed'
            WHEN content_files IS NOT NULL THEN 'open' ELSE 'none' END AS content
FROM published_items
LEFT JOIN items_with_content USING (item_id)
LEFT JOIN embargoed_items USING (item_id)
LEFT JOIN accession_years USING (item_id)
