-- uses: holding
WITH dated AS (
    SELECT CASE WHEN regexp_full_match(accession_year, '[0-9]{4}') THEN accession_year END AS y,
           content
    FROM holding
)
SELECT y AS accession_year,
       count(*) FILTER (content <> 'none') AS with_content,
       count(*) FILTER (content = 'none') AS metadata_only,
       (SELECT nullif(count(*), 0) FROM dated earlier WHERE earlier.y <= dated.y) AS running_total
FROM dated GROUP BY y
