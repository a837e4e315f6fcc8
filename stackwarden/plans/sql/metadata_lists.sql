-- uses: item_list
SELECT item_id,
       coalesce(min(listed) FILTER (field = 'dc.title'), '') AS titles,
       coalesce(min(listed) FILTER (field = 'dc.contributor.author'), '') AS authors,
       coalesce(min(listed) FILTER (field = 'dc.subject'), '') AS subjects,
       coalesce(min(listed) FILTER (field = 'dc.identifier'), '') AS identifiers
FROM item LEFT JOIN item_list USING (item_id)
GROUP BY item_id
