-- Counts of a clean zoo load: copies of keyed rows collapsed, rule breakers rejected, parents judged first.
WITH owners_d AS (SELECT *, count(*) AS copies FROM owners GROUP BY ALL),
owners_l AS (SELECT *, coalesce(id IS NULL OR name IS NULL OR phone_number IS NULL OR coalesce(length(rtrim(name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 15, false) OR coalesce(length(rtrim(address)) > 50, false) OR coalesce(id IN (SELECT id FROM owners_d GROUP BY id HAVING count(*) > 1), false), false) AS rejected FROM owners_d),
owners_kept AS (SELECT id FROM owners_l WHERE NOT rejected),
animal_types_d AS (SELECT *, count(*) AS copies FROM animal_types GROUP BY ALL),
animal_types_l AS (SELECT *, coalesce(id IS NULL OR animal_type IS NULL OR coalesce(length(rtrim(animal_type)) > 30, false) OR coalesce(id IN (SELECT id FROM animal_types_d GROUP BY id HAVING count(*) > 1), false), false) AS rejected FROM animal_types_d),
animal_types_kept AS (SELECT id FROM animal_types_l WHERE NOT rejected),
volunteers_departments_d AS (SELECT *, count(*) AS copies FROM volunteers_departments GROUP BY ALL),
volunteers_departments_l AS (SELECT *, coalesce(id IS NULL OR department_name IS NULL OR coalesce(length(rtrim(department_name)) > 30, false) OR coalesce(id IN (SELECT id FROM volunteers_departments_d GROUP BY id HAVING count(*) > 1), false), false) AS rejected FROM volunteers_departments_d),
volunteers_departments_kept AS (SELECT id FROM volunteers_departments_l WHERE NOT rejected),
cages_d AS (SELECT *, count(*) AS copies FROM cages GROUP BY ALL),
cages_l AS (SELECT *, coalesce(id IS NULL OR animal_type_id IS NULL OR coalesce(id IN (SELECT id FROM cages_d GROUP BY id HAVING count(*) > 1), false) OR (animal_type_id IS NOT NULL AND animal_type_id NOT IN (SELECT id FROM animal_types_kept)), false) AS rejected FROM cages_d),
cages_kept AS (SELECT id FROM cages_l WHERE NOT rejected),
animals_d AS (SELECT *, count(*) AS copies FROM animals GROUP BY ALL),
animals_l AS (SELECT *, coalesce(id IS NULL OR name IS NULL OR birthdate IS NULL OR animal_type_id IS NULL OR coalesce(length(rtrim(name)) > 30, false) OR coalesce(id IN (SELECT id FROM animals_d GROUP BY id HAVING count(*) > 1), false) OR (owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM owners_kept)) OR (animal_type_id IS NOT NULL AND animal_type_id NOT IN (SELECT id FROM animal_types_kept)), false) AS rejected FROM animals_d),
animals_kept AS (SELECT id FROM animals_l WHERE NOT rejected),
volunteers_d AS (SELECT *, count(*) AS copies FROM volunteers GROUP BY ALL),
volunteers_l AS (SELECT *, coalesce(id IS NULL OR name IS NULL OR phone_number IS NULL OR department_id IS NULL OR coalesce(length(rtrim(name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 15, false) OR coalesce(length(rtrim(address)) > 50, false) OR coalesce(id IN (SELECT id FROM volunteers_d GROUP BY id HAVING count(*) > 1), false) OR (animal_id IS NOT NULL AND animal_id NOT IN (SELECT id FROM animals_kept)) OR (department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM volunteers_departments_kept)), false) AS rejected FROM volunteers_d),
volunteers_kept AS (SELECT id FROM volunteers_l WHERE NOT rejected),
animals_cages_d AS (SELECT *, 1 AS copies FROM animals_cages),
animals_cages_l AS (SELECT *, coalesce(cage_id IS NULL OR animal_id IS NULL OR (cage_id IS NOT NULL AND cage_id NOT IN (SELECT id FROM cages_kept)) OR (animal_id IS NOT NULL AND animal_id NOT IN (SELECT id FROM animals_kept)), false) AS rejected FROM animals_cages_d)
SELECT 'owners' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM owners_l
UNION ALL
SELECT 'animal_types' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM animal_types_l
UNION ALL
SELECT 'volunteers_departments' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM volunteers_departments_l
UNION ALL
SELECT 'cages' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM cages_l
UNION ALL
SELECT 'animals' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM animals_l
UNION ALL
SELECT 'volunteers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM volunteers_l
UNION ALL
SELECT 'animals_cages' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM animals_cages_l
