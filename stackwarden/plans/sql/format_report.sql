SELECT short_description AS name,
       coalesce((SELECT string_agg(e, ', ' ORDER BY e) FROM unnest(f.extensions) AS listed(e)), '')
           AS extensions,
       mimetype AS mime_type,
       CASE f.support_level WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Known' WHEN 2 THEN 'Supported'
            ELSE 'Unrecognised' END AS support_level
FROM registry_entry f WHERE kind = 'format' AND NOT internal
