-- Rows before and after deleting type Mammals along both paths of the diamond.
WITH gone_type AS (SELECT DISTINCT id FROM animal_types WHERE animal_type = 'Mammals' AND id IS NOT NULL),
gone_cage AS (SELECT DISTINCT id FROM cages WHERE animal_type_id IN (SELECT id FROM gone_type) AND id IS NOT NULL),
gone_animal AS (SELECT DISTINCT id FROM animals WHERE animal_type_id IN (SELECT id FROM gone_type) AND id IS NOT NULL),
counts AS (
  SELECT 'animal_types' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE animal_type = 'Mammals') AS rows_deleted FROM animal_types
  UNION ALL
  SELECT 'cages', count(*), count(*) FILTER (WHERE animal_type_id IN (SELECT id FROM gone_type)) FROM cages
  UNION ALL
  SELECT 'animals', count(*), count(*) FILTER (WHERE animal_type_id IN (SELECT id FROM gone_type)) FROM animals
  UNION ALL
  SELECT 'animals_cages', count(*), count(*) FILTER (WHERE cage_id IN (SELECT id FROM gone_cage)
                                                      OR animal_id IN (SELECT id FROM gone_animal)) FROM animals_cages
  UNION ALL
  SELECT 'volunteers', count(*), count(*) FILTER (WHERE animal_id IN (SELECT id FROM gone_animal)) FROM volunteers)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM counts
