-- Taxi rows whose CHECK rules are false (NULL passes).
SELECT DISTINCT 'drivers' AS table_name, id, 'driver_age_positive' AS rule_name FROM drivers WHERE NOT (age > 0)
UNION
SELECT DISTINCT 'cars', id, 'car_year_positive' FROM cars WHERE NOT (year > 0)
UNION
SELECT DISTINCT 'cars', id, 'car_mileage_positive' FROM cars WHERE NOT (mileage > 0)
UNION
SELECT DISTINCT 'courses', id, 'bill_positive' FROM courses WHERE NOT (bill > 0)
