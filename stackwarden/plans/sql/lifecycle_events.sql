-- uses: app_line
WITH typed AS (
    SELECT DISTINCT *, regexp_extract(line, '[0-9]+$') AS n, CASE
        WHEN regexp_matches(line, '(?s):remove_bitstream:bundle_id=.*,bitstream_id=[0-9]+$')
            THEN 'remove_bitstream'
        WHEN regexp_matches(line, ':update_bitstream:bitstream_id=[0-9]+$') THEN 'update_bitstream'
        WHEN regexp_matches(line, ':delete_bitstream:bitstream_id=[0-9]+$') THEN 'delete_bitstream'
        WHEN regexp_matches(line, '(?s):set_logo:.*bitstream_id=[0-9]+$') THEN 'set_logo'
        WHEN regexp_matches(line, '(?s):bundle_id=.*[,:]bitstream_id=[0-9]+$') THEN 'link'
        WHEN regexp_matches(line, '(?s):add_bundle:item_id=.*bundle_id=[0-9]+$') THEN 'add_bundle'
        WHEN regexp_matches(line, '(?s):remove_bundle:item_id=.*bundle_id=[0-9]+$')
            THEN 'remove_bundle'
    END AS action
    FROM app_line WHERE action IS NOT NULL
), texts AS (
    SELECT *, CASE
        WHEN action IN ('add_bundle', 'remove_bundle')
            THEN [NULL, n, regexp_extract(line, '(?s).*item_id=([^,]*)', 1)]
        WHEN action IN ('remove_bitstream', 'link')
            THEN [n, regexp_extract(line, '(?s).*bundle_id=([^,]*)', 1), NULL]
        ELSE [n, NULL, NULL]
    END AS given,
    [if(regexp_full_match(id, '[0-9]+'), try_cast(id AS BIGINT), NULL) FOR id IN given] AS ids
    FROM typed
)
SELECT host, file_name, line_no, ts, action, ids[1] AS bitstream_id, ids[2] AS bundle_id,
       ids[3] AS item_id, line
FROM texts WHERE list_count(ids) = list_count(given)
