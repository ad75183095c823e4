-- Rows breaking each kind of declared rule, per zoo table; zeros included.
WITH f_owners AS (
  SELECT
    coalesce(id IS NULL OR name IS NULL OR phone_number IS NULL, false) AS f_not_null,
    coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM owners GROUP BY id HAVING count(*) > 1), false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(coalesce(length(rtrim(name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 15, false) OR coalesce(length(rtrim(address)) > 50, false), false) AS f_length,
    coalesce(false, false) AS f_foreign_key
  FROM owners),
f_animal_types AS (
  SELECT
    coalesce(id IS NULL OR animal_type IS NULL, false) AS f_not_null,
    coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM animal_types GROUP BY id HAVING count(*) > 1), false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(coalesce(length(rtrim(animal_type)) > 30, false), false) AS f_length,
    coalesce(false, false) AS f_foreign_key
  FROM animal_types),
f_cages AS (
  SELECT
    coalesce(id IS NULL OR animal_type_id IS NULL, false) AS f_not_null,
    coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM cages GROUP BY id HAVING count(*) > 1), false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(false, false) AS f_length,
    coalesce((animal_type_id IS NOT NULL AND animal_type_id NOT IN (SELECT id FROM animal_types WHERE id IS NOT NULL)), false) AS f_foreign_key
  FROM cages),
f_animals AS (
  SELECT
    coalesce(id IS NULL OR name IS NULL OR birthdate IS NULL OR animal_type_id IS NULL, false) AS f_not_null,
    coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM animals GROUP BY id HAVING count(*) > 1), false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(coalesce(length(rtrim(name)) > 30, false), false) AS f_length,
    coalesce((owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM owners WHERE id IS NOT NULL)) OR (animal_type_id IS NOT NULL AND animal_type_id NOT IN (SELECT id FROM animal_types WHERE id IS NOT NULL)), false) AS f_foreign_key
  FROM animals),
f_volunteers_departments AS (
  SELECT
    coalesce(id IS NULL OR department_name IS NULL, false) AS f_not_null,
    coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM volunteers_departments GROUP BY id HAVING count(*) > 1), false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(coalesce(length(rtrim(department_name)) > 30, false), false) AS f_length,
    coalesce(false, false) AS f_foreign_key
  FROM volunteers_departments),
f_volunteers AS (
  SELECT
    coalesce(id IS NULL OR name IS NULL OR phone_number IS NULL OR department_id IS NULL, false) AS f_not_null,
    coalesce((id IS NULL) OR (id) IN (SELECT (id) FROM volunteers GROUP BY id HAVING count(*) > 1), false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(coalesce(length(rtrim(name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 15, false) OR coalesce(length(rtrim(address)) > 50, false), false) AS f_length,
    coalesce((animal_id IS NOT NULL AND animal_id NOT IN (SELECT id FROM animals WHERE id IS NOT NULL)) OR (department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM volunteers_departments WHERE id IS NOT NULL)), false) AS f_foreign_key
  FROM volunteers),
f_animals_cages AS (
  SELECT
    coalesce(cage_id IS NULL OR animal_id IS NULL, false) AS f_not_null,
    coalesce(false, false) AS f_key,
    coalesce(false, false) AS f_check,
    coalesce(false, false) AS f_length,
    coalesce((cage_id IS NOT NULL AND cage_id NOT IN (SELECT id FROM cages WHERE id IS NOT NULL)) OR (animal_id IS NOT NULL AND animal_id NOT IN (SELECT id FROM animals WHERE id IS NOT NULL)), false) AS f_foreign_key
  FROM animals_cages)
SELECT 'owners' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_owners
UNION ALL
SELECT 'owners' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_owners
UNION ALL
SELECT 'owners' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_owners
UNION ALL
SELECT 'owners' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_owners
UNION ALL
SELECT 'owners' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_owners
UNION ALL
SELECT 'animal_types' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_animal_types
UNION ALL
SELECT 'animal_types' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_animal_types
UNION ALL
SELECT 'animal_types' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_animal_types
UNION ALL
SELECT 'animal_types' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_animal_types
UNION ALL
SELECT 'animal_types' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_animal_types
UNION ALL
SELECT 'cages' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_cages
UNION ALL
SELECT 'cages' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_cages
UNION ALL
SELECT 'cages' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_cages
UNION ALL
SELECT 'cages' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_cages
UNION ALL
SELECT 'cages' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_cages
UNION ALL
SELECT 'animals' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_animals
UNION ALL
SELECT 'animals' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_animals
UNION ALL
SELECT 'animals' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_animals
UNION ALL
SELECT 'animals' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_animals
UNION ALL
SELECT 'animals' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_animals
UNION ALL
SELECT 'volunteers_departments' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_volunteers_departments
UNION ALL
SELECT 'volunteers_departments' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_volunteers_departments
UNION ALL
SELECT 'volunteers_departments' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_volunteers_departments
UNION ALL
SELECT 'volunteers_departments' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_volunteers_departments
UNION ALL
SELECT 'volunteers_departments' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_volunteers_departments
UNION ALL
SELECT 'volunteers' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_volunteers
UNION ALL
SELECT 'volunteers' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_volunteers
UNION ALL
SELECT 'volunteers' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_volunteers
UNION ALL
SELECT 'volunteers' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_volunteers
UNION ALL
SELECT 'volunteers' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_volunteers
UNION ALL
SELECT 'animals_cages' AS table_name, 'not_null' AS rule_kind, CAST(count(*) FILTER (WHERE f_not_null) AS BIGINT) AS violating_rows FROM f_animals_cages
UNION ALL
SELECT 'animals_cages' AS table_name, 'key' AS rule_kind, CAST(count(*) FILTER (WHERE f_key) AS BIGINT) AS violating_rows FROM f_animals_cages
UNION ALL
SELECT 'animals_cages' AS table_name, 'check' AS rule_kind, CAST(count(*) FILTER (WHERE f_check) AS BIGINT) AS violating_rows FROM f_animals_cages
UNION ALL
SELECT 'animals_cages' AS table_name, 'length' AS rule_kind, CAST(count(*) FILTER (WHERE f_length) AS BIGINT) AS violating_rows FROM f_animals_cages
UNION ALL
SELECT 'animals_cages' AS table_name, 'foreign_key' AS rule_kind, CAST(count(*) FILTER (WHERE f_foreign_key) AS BIGINT) AS violating_rows FROM f_animals_cages
