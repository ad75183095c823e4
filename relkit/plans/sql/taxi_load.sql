-- Counts of a clean taxi load: copies of keyed rows collapsed, rule breakers rejected, parents judged first.
WITH categories_kept AS (SELECT CAST(r_regionkey + 1 AS BIGINT) AS id FROM region),
taxi_addresses_d AS (SELECT *, count(*) AS copies FROM taxi_addresses GROUP BY ALL),
taxi_addresses_l AS (SELECT *, coalesce(id IS NULL OR name IS NULL OR coalesce(length(rtrim(name)) > 100, false) OR coalesce(id IN (SELECT id FROM taxi_addresses_d GROUP BY id HAVING count(*) > 1), false), false) AS rejected FROM taxi_addresses_d),
taxi_addresses_kept AS (SELECT id FROM taxi_addresses_l WHERE NOT rejected),
riders_d AS (SELECT *, count(*) AS copies FROM riders GROUP BY ALL),
riders_l AS (SELECT *, coalesce(id IS NULL OR full_name IS NULL OR phone_number IS NULL OR coalesce(length(rtrim(full_name)) > 50, false) OR coalesce(length(rtrim(phone_number)) > 20, false) OR coalesce(id IN (SELECT id FROM riders_d GROUP BY id HAVING count(*) > 1), false), false) AS rejected FROM riders_d),
riders_kept AS (SELECT id FROM riders_l WHERE NOT rejected),
drivers_d AS (SELECT *, count(*) AS copies FROM drivers GROUP BY ALL),
drivers_l AS (SELECT *, coalesce(id IS NULL OR first_name IS NULL OR last_name IS NULL OR age IS NULL OR NOT coalesce(age > 0, true) OR coalesce(length(rtrim(first_name)) > 30, false) OR coalesce(length(rtrim(last_name)) > 30, false) OR coalesce(id IN (SELECT id FROM drivers_d GROUP BY id HAVING count(*) > 1), false), false) AS rejected FROM drivers_d),
drivers_kept AS (SELECT id FROM drivers_l WHERE NOT rejected),
cars_d AS (SELECT *, count(*) AS copies FROM cars GROUP BY ALL),
cars_l AS (SELECT *, coalesce(id IS NULL OR make IS NULL OR year IS NULL OR condition IS NULL OR category_id IS NULL OR NOT coalesce(year > 0, true) OR NOT coalesce(mileage > 0, true) OR coalesce(length(rtrim(make)) > 20, false) OR coalesce(length(rtrim(model)) > 20, false) OR coalesce(length(rtrim(condition)) > 1, false) OR coalesce(id IN (SELECT id FROM cars_d GROUP BY id HAVING count(*) > 1), false) OR (category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories_kept)), false) AS rejected FROM cars_d),
cars_kept AS (SELECT id FROM cars_l WHERE NOT rejected),
courses_d AS (SELECT *, count(*) AS copies FROM courses GROUP BY ALL),
courses_l AS (SELECT *, coalesce(id IS NULL OR from_address_id IS NULL OR start IS NULL OR car_id IS NULL OR client_id IS NULL OR NOT coalesce(bill > 0, true) OR coalesce(id IN (SELECT id FROM courses_d GROUP BY id HAVING count(*) > 1), false) OR (from_address_id IS NOT NULL AND from_address_id NOT IN (SELECT id FROM taxi_addresses_kept)) OR (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars_kept)) OR (client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM riders_kept)), false) AS rejected FROM courses_d),
courses_kept AS (SELECT id FROM courses_l WHERE NOT rejected),
cars_drivers_d AS (SELECT *, 1 AS copies FROM cars_drivers),
cars_drivers_l AS (SELECT *, coalesce(car_id IS NULL OR driver_id IS NULL OR (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars_kept)) OR (driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers_kept)), false) AS rejected FROM cars_drivers_d)
SELECT 'taxi_addresses' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM taxi_addresses_l
UNION ALL
SELECT 'riders' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM riders_l
UNION ALL
SELECT 'drivers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM drivers_l
UNION ALL
SELECT 'cars' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM cars_l
UNION ALL
SELECT 'courses' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM courses_l
UNION ALL
SELECT 'cars_drivers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies) - count(*) AS BIGINT) AS copies_dropped, CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_kept FROM cars_drivers_l
