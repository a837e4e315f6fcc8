-- uses: published_items, item_value
WITH wanted AS (
    SELECT item_id, owning_collection AS collection_id,
           unnest(['dc.title', 'dc.date.accessioned', 'dc.identifier', 'dc.relation',
                   'dc.relation.uri']) AS field
    FROM published_items
), filled AS (
    SELECT item_id, field, count(*) AS n
    FROM item_value WHERE trim(text_value, ' ') <> '' GROUP BY ALL
)
SELECT collection_id, field AS field_name, count(*) AS total_items, count(n) AS filled_items,
       count(*) FILTER (n > 1) AS repeated_items, filled_items / total_items AS filled_share
FROM wanted LEFT JOIN filled USING (item_id, field)
GROUP BY collection_id, field
