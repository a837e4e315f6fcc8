WITH RECURSIVE identifier AS (
    SELECT eperson_id, 'email' AS kind, lower(trim(email, ' ')) AS text FROM eperson
    UNION ALL SELECT eperson_id, 'netid', lower(trim(netid, ' ')) FROM eperson
), edge AS (
    SELECT a.eperson_id AS a, b.eperson_id AS b
    FROM identifier a JOIN identifier b USING (kind, text)
    WHERE text <> '' AND a.eperson_id <> b.eperson_id
), reached AS (
    SELECT a, b FROM edge
    UNION SELECT reached.a, edge.b FROM reached JOIN edge ON edge.a = reached.b
)
SELECT a AS eperson_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size
FROM reached GROUP BY a
