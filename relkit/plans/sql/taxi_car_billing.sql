-- Rides and exact mean bill per car (rounded half away from zero in integer cents); cars with two rides left out.
WITH rides AS (SELECT DISTINCT id, car_id, bill FROM courses WHERE car_id IS NOT NULL),
per_car AS (
  SELECT car_id, count(*) AS n,
         CAST(sum(CAST(round(bill * 100) AS HUGEINT)) AS HUGEINT) AS cents,
         count(bill) AS billed
  FROM rides GROUP BY car_id)
SELECT c.id, c.make, c.mileage,
       CAST(coalesce(p.n, 0) AS BIGINT) AS count_of_courses,
       CASE WHEN p.billed > 0 THEN
         CAST(CAST(sign(p.cents) * ((abs(p.cents) * 2 + p.billed) // (2 * p.billed)) AS DECIMAL(18, 0)) / 100
              AS DECIMAL(16, 2))
       END AS average_bill
FROM cars c LEFT JOIN per_car p ON c.id = p.car_id
WHERE coalesce(p.n, 0) != 2
ORDER BY count_of_courses DESC, c.id ASC
