-- Rows before and after deleting owners named Shared Name with their animals, volunteers and cage links.
WITH gone_owner AS (SELECT DISTINCT id FROM owners WHERE name = 'Shared Name' AND id IS NOT NULL),
gone_animal AS (SELECT DISTINCT id FROM animals WHERE owner_id IN (SELECT id FROM gone_owner) AND id IS NOT NULL),
counts AS (
  SELECT 'owners' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE name = 'Shared Name') AS rows_deleted FROM owners
  UNION ALL
  SELECT 'animals', count(*), count(*) FILTER (WHERE owner_id IN (SELECT id FROM gone_owner)) FROM animals
  UNION ALL
  SELECT 'volunteers', count(*), count(*) FILTER (WHERE animal_id IN (SELECT id FROM gone_animal)) FROM volunteers
  UNION ALL
  SELECT 'animals_cages', count(*), count(*) FILTER (WHERE animal_id IN (SELECT id FROM gone_animal)) FROM animals_cages)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM counts
