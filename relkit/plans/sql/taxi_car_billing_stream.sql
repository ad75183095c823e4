-- Per-car distinct rides and exact mean bill for cars in cars with at least one ride.
WITH rides AS (SELECT DISTINCT id, car_id, bill FROM courses WHERE car_id IN (SELECT id FROM cars)),
per_car AS (
  SELECT car_id, count(*) AS n, CAST(sum(CAST(round(bill * 100) AS HUGEINT)) AS HUGEINT) AS cents,
         count(bill) AS billed
  FROM rides GROUP BY car_id)
SELECT CAST(car_id AS BIGINT) AS id, CAST(n AS BIGINT) AS count_of_courses,
       CASE WHEN billed > 0 THEN
         CAST(CAST(sign(cents) * ((abs(cents) * 2 + billed) // (2 * billed)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(16, 2))
       END AS average_bill
FROM per_car
