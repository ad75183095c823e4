-- Distinct rides and their bill total per day and car category; each ride counts once.
WITH kinds AS (
  SELECT DISTINCT c.id AS car_id, left(r.r_name, 10) AS category_name
  FROM cars c JOIN region r ON c.category_id = r.r_regionkey + 1),
rides AS (SELECT DISTINCT id, CAST(start AS DATE) AS day, car_id, bill FROM courses)
SELECT day, category_name, count(*) AS rides, CAST(sum(bill) AS DECIMAL(20, 2)) AS total_bill
FROM rides JOIN kinds USING (car_id)
GROUP BY day, category_name
ORDER BY day, category_name
