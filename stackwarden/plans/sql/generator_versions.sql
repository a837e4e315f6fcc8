WITH page AS (
    SELECT DISTINCT check_id, url, ts,
           regexp_extract_all(stdout_text, '<meta *name="Generator"([^>]*)>', 1) AS tags
    FROM host_check WHERE tool = 'page'
), tag AS (
    SELECT *, generate_subscripts(tags, 1)::INT AS tag_no, string_split(unnest(tags), '"') AS pieces
    FROM page
)
SELECT check_id, url, ts, tag_no, if(len(pieces) > 2, pieces[2], NULL) AS version FROM tag
