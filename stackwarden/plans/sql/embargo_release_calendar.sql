-- uses: holding
WITH released AS (
    SELECT collection_id, date_trunc('month', embargo_until)::DATE AS release_month
    FROM holding WHERE content = 'embargoed'
)
SELECT collection_id, release_month, count(*) AS released_items,
       (SELECT count(*) FROM released later
        WHERE later.collection_id = r.collection_id
          AND later.release_month > r.release_month) AS still_embargoed
FROM released r GROUP BY collection_id, release_month
