-- uses: item_link
WITH RECURSIVE edge AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM item_link WHERE field = 'dc.relation.uri'
), reached AS (
    SELECT a, b FROM edge
    UNION SELECT reached.a, edge.b FROM reached JOIN edge ON edge.a = reached.b
)
SELECT a AS item_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size
FROM reached GROUP BY a
