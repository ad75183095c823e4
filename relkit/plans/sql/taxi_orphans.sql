-- Taxi foreign-key values that name no parent row; categories are the region rows (id r_regionkey + 1).
WITH categories AS (SELECT CAST(r_regionkey + 1 AS BIGINT) AS id FROM region)
SELECT table_name, column_name, CAST(missing_id AS BIGINT) AS missing_id, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'cars' AS table_name, 'category_id' AS column_name, category_id AS missing_id, count(*) AS rows
  FROM cars c WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.id = c.category_id) GROUP BY category_id
  UNION ALL
  SELECT 'courses', 'from_address_id', from_address_id, count(*)
  FROM courses c WHERE from_address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM taxi_addresses p WHERE p.id = c.from_address_id) GROUP BY from_address_id
  UNION ALL
  SELECT 'courses', 'car_id', car_id, count(*)
  FROM courses c WHERE car_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cars p WHERE p.id = c.car_id) GROUP BY car_id
  UNION ALL
  SELECT 'courses', 'client_id', client_id, count(*)
  FROM courses c WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM riders p WHERE p.id = c.client_id) GROUP BY client_id
  UNION ALL
  SELECT 'cars_drivers', 'car_id', car_id, count(*)
  FROM cars_drivers c WHERE car_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cars p WHERE p.id = c.car_id) GROUP BY car_id
  UNION ALL
  SELECT 'cars_drivers', 'driver_id', driver_id, count(*)
  FROM cars_drivers c WHERE driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers p WHERE p.id = c.driver_id) GROUP BY driver_id
)
