-- Addresses after deriving from female accounts, recoding and purging.
WITH derived AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM addresses) + row_number() OVER (ORDER BY id) AS BIGINT) AS id,
         username AS street, password AS town, ip AS country, CAST(age AS BIGINT) AS account_id
  FROM accounts WHERE gender = 'F'),
appended AS (
  SELECT * FROM addresses
  UNION ALL
  SELECT * FROM derived),
recoded AS (
  SELECT id, street, town,
         CASE WHEN country LIKE 'B%' THEN 'Blocked' WHEN country LIKE 'T%' THEN 'Test'
              WHEN country LIKE 'P%' THEN 'In Progress' ELSE country END AS country,
         account_id
  FROM appended)
SELECT * FROM recoded
WHERE NOT coalesce(id % 2 = 0 AND (street LIKE '%r%' OR street LIKE '%R%'), false)
