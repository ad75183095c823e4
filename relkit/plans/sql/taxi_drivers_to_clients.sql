-- New riders from drivers 10 to 20; ids continue after the largest rider id.
SELECT CAST((SELECT coalesce(max(id), 0) FROM riders) + row_number() OVER (ORDER BY id) AS BIGINT) AS id,
       concat(first_name, ' ', last_name) AS full_name,
       '(088) 9999' || (id * 2) AS phone_number
FROM drivers
WHERE id BETWEEN 10 AND 20
