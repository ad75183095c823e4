-- Ownerless animals born after 2016 that are not birds.
SELECT a.name AS animal, CAST(year(a.birthdate) AS INTEGER) AS birth_year, t.animal_type
FROM animals a JOIN animal_types t ON a.animal_type_id = t.id
WHERE a.owner_id IS NULL AND t.animal_type != 'Birds' AND year(a.birthdate) > 2016
ORDER BY a.name
