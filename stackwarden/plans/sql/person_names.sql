-- uses: person_name
SELECT e.eperson_id, n.firstname, n.lastname
FROM eperson e LEFT JOIN person_name n ON n.eperson_id = e.eperson_id AND has_both
