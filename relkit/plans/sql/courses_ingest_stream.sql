-- One row per distinct ride id with a NULL or positive bill and existing address, car and rider.
SELECT DISTINCT id, from_address_id, start, bill, car_id, client_id FROM courses
WHERE (bill IS NULL OR bill > 0)
  AND from_address_id IN (SELECT id FROM taxi_addresses)
  AND car_id IN (SELECT id FROM cars)
  AND client_id IN (SELECT id FROM riders)
