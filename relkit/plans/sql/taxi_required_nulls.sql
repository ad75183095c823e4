-- Missing values per declared NOT NULL taxi column, copies included.
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
  SELECT 'taxi_addresses' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM taxi_addresses
  UNION ALL SELECT 'taxi_addresses', 'name', count(*) FILTER (WHERE name IS NULL) FROM taxi_addresses
  UNION ALL SELECT 'riders', 'id', count(*) FILTER (WHERE id IS NULL) FROM riders
  UNION ALL SELECT 'riders', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM riders
  UNION ALL SELECT 'riders', 'phone_number', count(*) FILTER (WHERE phone_number IS NULL) FROM riders
  UNION ALL SELECT 'drivers', 'id', count(*) FILTER (WHERE id IS NULL) FROM drivers
  UNION ALL SELECT 'drivers', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM drivers
  UNION ALL SELECT 'drivers', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM drivers
  UNION ALL SELECT 'drivers', 'age', count(*) FILTER (WHERE age IS NULL) FROM drivers
  UNION ALL SELECT 'cars', 'id', count(*) FILTER (WHERE id IS NULL) FROM cars
  UNION ALL SELECT 'cars', 'make', count(*) FILTER (WHERE make IS NULL) FROM cars
  UNION ALL SELECT 'cars', 'year', count(*) FILTER (WHERE year IS NULL) FROM cars
  UNION ALL SELECT 'cars', 'condition', count(*) FILTER (WHERE condition IS NULL) FROM cars
  UNION ALL SELECT 'cars', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM cars
  UNION ALL SELECT 'courses', 'id', count(*) FILTER (WHERE id IS NULL) FROM courses
  UNION ALL SELECT 'courses', 'from_address_id', count(*) FILTER (WHERE from_address_id IS NULL) FROM courses
  UNION ALL SELECT 'courses', 'start', count(*) FILTER (WHERE start IS NULL) FROM courses
  UNION ALL SELECT 'courses', 'car_id', count(*) FILTER (WHERE car_id IS NULL) FROM courses
  UNION ALL SELECT 'courses', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM courses
  UNION ALL SELECT 'cars_drivers', 'car_id', count(*) FILTER (WHERE car_id IS NULL) FROM cars_drivers
  UNION ALL SELECT 'cars_drivers', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM cars_drivers
)
