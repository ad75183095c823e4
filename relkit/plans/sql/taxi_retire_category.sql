-- Rows before and after deleting category ASIA with its cars and those cars' rides and driver links.
WITH categories AS (SELECT CAST(r_regionkey + 1 AS BIGINT) AS id, left(r_name, 10) AS name FROM region),
gone_cat AS (SELECT id FROM categories WHERE name = 'ASIA'),
gone_car AS (SELECT DISTINCT id FROM cars WHERE category_id IN (SELECT id FROM gone_cat) AND id IS NOT NULL),
counts AS (
  SELECT 'categories' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE name = 'ASIA') AS rows_deleted FROM categories
  UNION ALL
  SELECT 'cars', count(*), count(*) FILTER (WHERE category_id IN (SELECT id FROM gone_cat)) FROM cars
  UNION ALL
  SELECT 'courses', count(*), count(*) FILTER (WHERE car_id IN (SELECT id FROM gone_car)) FROM courses
  UNION ALL
  SELECT 'cars_drivers', count(*), count(*) FILTER (WHERE car_id IN (SELECT id FROM gone_car)) FROM cars_drivers)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM counts
