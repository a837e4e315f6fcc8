-- uses: ranked_event
WITH candidate AS (
    SELECT bundle_id, arg_max(item_id, log_rank) FILTER (item_id IS NOT NULL) AS logged,
           (SELECT if(count(*) = 1, min(parent_id), NULL) FROM catalog_link
            WHERE link_table = 'item2bundle' AND child_id = bundle_id) AS linked
    FROM ranked_event WHERE bundle_id IS NOT NULL GROUP BY bundle_id
)
SELECT bundle_id, coalesce(logged, linked) AS item_id,
       CASE WHEN logged IS NOT NULL THEN 'log' WHEN linked IS NOT NULL THEN 'catalog' END
           AS item_source
FROM candidate
