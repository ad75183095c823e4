-- Animals with type name and day.month.year birthdate, by name.
SELECT a.name, t.animal_type, strftime(a.birthdate, '%d.%m.%Y') AS birthdate
FROM animals a JOIN animal_types t ON a.animal_type_id = t.id
ORDER BY a.name
