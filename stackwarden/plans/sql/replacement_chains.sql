-- uses: item_link
WITH RECURSIVE successor AS (
    SELECT a, max(b) AS b FROM item_link WHERE field = 'dc.relation.isreplacedby' GROUP BY a
), ending AS (
    SELECT a, b AS current_item_id, 1::BIGINT AS hops
    FROM successor WHERE b NOT IN (SELECT a FROM successor)
    UNION ALL
    SELECT successor.a, current_item_id, hops + 1 FROM successor JOIN ending ON ending.a = b
)
SELECT a AS item_id, current_item_id, hops, hops IS NULL AS loops
FROM successor LEFT JOIN ending USING (a)
