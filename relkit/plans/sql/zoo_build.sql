-- Rows built per zoo table and rows breaking any declared rule.
WITH b_owners AS (SELECT coalesce(id IS NULL OR name IS NULL OR phone_number IS NULL, false) OR coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM owners GROUP BY id HAVING count(*) > 1), false) OR coalesce(false, false) OR coalesce(coalesce(length(rtrim(name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 15, false) OR coalesce(length(rtrim(address)) > 50, false), false) OR coalesce(false, false) AS bad FROM owners),
b_animal_types AS (SELECT coalesce(id IS NULL OR animal_type IS NULL, false) OR coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM animal_types GROUP BY id HAVING count(*) > 1), false) OR coalesce(false, false) OR coalesce(coalesce(length(rtrim(animal_type)) > 30, false), false) OR coalesce(false, false) AS bad FROM animal_types),
b_cages AS (SELECT coalesce(id IS NULL OR animal_type_id IS NULL, false) OR coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM cages GROUP BY id HAVING count(*) > 1), false) OR coalesce(false, false) OR coalesce(false, false) OR coalesce((animal_type_id IS NOT NULL AND animal_type_id NOT IN (SELECT id FROM animal_types WHERE id IS NOT NULL)), false) AS bad FROM cages),
b_animals AS (SELECT coalesce(id IS NULL OR name IS NULL OR birthdate IS NULL OR animal_type_id IS NULL, false) OR coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM animals GROUP BY id HAVING count(*) > 1), false) OR coalesce(false, false) OR coalesce(coalesce(length(rtrim(name)) > 30, false), false) OR coalesce((owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM owners WHERE id IS NOT NULL)) OR (animal_type_id IS NOT NULL AND animal_type_id NOT IN (SELECT id FROM animal_types WHERE id IS NOT NULL)), false) AS bad FROM animals),
b_volunteers_departments AS (SELECT coalesce(id IS NULL OR department_name IS NULL, false) OR coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM volunteers_departments GROUP BY id HAVING count(*) > 1), false) OR coalesce(false, false) OR coalesce(coalesce(length(rtrim(department_name)) > 30, false), false) OR coalesce(false, false) AS bad FROM volunteers_departments),
b_volunteers AS (SELECT coalesce(id IS NULL OR name IS NULL OR phone_number IS NULL OR department_id IS NULL, false) OR coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM volunteers GROUP BY id HAVING count(*) > 1), false) OR coalesce(false, false) OR coalesce(coalesce(length(rtrim(name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 15, false) OR coalesce(length(rtrim(address)) > 50, false), false) OR coalesce((animal_id IS NOT NULL AND animal_id NOT IN (SELECT id FROM animals WHERE id IS NOT NULL)) OR (department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM volunteers_departments WHERE id IS NOT NULL)), false) AS bad FROM volunteers),
b_animals_cages AS (SELECT coalesce(cage_id IS NULL OR animal_id IS NULL, false) OR coalesce(false, false) OR coalesce(false, false) OR coalesce(false, false) OR coalesce((cage_id IS NOT NULL AND cage_id NOT IN (SELECT id FROM cages WHERE id IS NOT NULL)) OR (animal_id IS NOT NULL AND animal_id NOT IN (SELECT id FROM animals WHERE id IS NOT NULL)), false) AS bad FROM animals_cages)
SELECT 'owners' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_owners
UNION ALL
SELECT 'animal_types' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_animal_types
UNION ALL
SELECT 'cages' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_cages
UNION ALL
SELECT 'animals' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_animals
UNION ALL
SELECT 'volunteers_departments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_volunteers_departments
UNION ALL
SELECT 'volunteers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_volunteers
UNION ALL
SELECT 'animals_cages' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM b_animals_cages
