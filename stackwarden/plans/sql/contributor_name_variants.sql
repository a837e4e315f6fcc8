-- uses: item_value
WITH person AS (
    SELECT regexp_replace(lower(trim(text_value, ' ')), ' +', ' ', 'g') AS name, count(*) AS uses
    FROM item_value WHERE field IN ('dc.contributor.author', 'dc.contributor.advisor')
    GROUP BY name HAVING name <> ''
), shortened AS (
    SELECT name, place, left(name, place - 1) || substring(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM person)
), pair(name_a, name_b) AS (
    SELECT a.name, b.name FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM shortened
)
SELECT name_a, name_b, a.uses AS uses_a, b.uses AS uses_b
FROM pair JOIN person a ON a.name = name_a JOIN person b ON b.name = name_b
