-- uses: app_line, field_value
WITH request AS (
    SELECT DISTINCT *, date_trunc('month', ts)::DATE AS usage_month,
           nullif(regexp_extract(line, ':session_id=([^:]+):', 1), '') AS session
    FROM app_line WHERE ts IS NOT NULL
), page AS (
    SELECT handle.handle, item_id
    FROM handle JOIN item ON resource_type_id = 2 AND resource_id = item_id
), original AS (
    SELECT DISTINCT down.child_id AS bitstream_id, item_id
    FROM item
    JOIN catalog_link up ON up.link_table = 'item2bundle' AND up.parent_id = item_id
    JOIN catalog_link down ON down.link_table = 'bundle2bitstream' AND down.parent_id = up.child_id
    JOIN field_value ON resource_type_id = 1 AND resource_id = up.child_id
    WHERE field = 'dc.title' AND text_value = 'ORIGINAL'
), counted AS (
    SELECT item_id, usage_month, session, true AS is_view
    FROM request LEFT JOIN page ON handle = regexp_extract(line, '(?s):view_item:handle=(.*)$', 1)
    WHERE contains(line, ':view_item:handle=')
    UNION ALL
    SELECT item_id, usage_month, session, false
    FROM (SELECT *, regexp_extract(line, ':view_bitstream:bitstream_id=([0-9]+)$', 1) AS digits
          FROM request WHERE digits <> '')
    LEFT JOIN original ON bitstream_id = try_cast(digits AS BIGINT)
)
SELECT item_id, usage_month, owning_collection AS collection_id, count(*) FILTER (is_view) AS views,
       count(*) FILTER (NOT is_view) AS downloads, count(DISTINCT session) AS sessions
FROM counted LEFT JOIN item USING (item_id) GROUP BY ALL
