-- Riders after drivers 10 to 20 join and idle riders are pruned.
WITH new_riders AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM riders) + row_number() OVER (ORDER BY id) AS BIGINT) AS id,
         concat(first_name, ' ', last_name) AS full_name,
         '(088) 9999' || (id * 2) AS phone_number
  FROM drivers WHERE id BETWEEN 10 AND 20),
all_riders AS (
  SELECT * FROM riders UNION ALL SELECT * FROM new_riders)
SELECT * FROM all_riders r
WHERE NOT coalesce(NOT EXISTS (SELECT 1 FROM courses c WHERE c.client_id = r.id) AND length(r.full_name) > 3, false)
