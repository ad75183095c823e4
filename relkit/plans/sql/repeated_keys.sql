-- Ids held by several rows (or NULL) in the ten keyed tables: stored copies and distinct complete rows.
SELECT table_name, CAST(id AS BIGINT) AS id, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions FROM (
  SELECT 'accounts' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM accounts GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'addresses' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM addresses GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'photos' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM photos GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'comments' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM comments GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'likes' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM likes GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'taxi_addresses' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM taxi_addresses GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'riders' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM riders GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'drivers' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM drivers GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'cars' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM cars GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
  UNION ALL
  SELECT 'courses' AS table_name, id, sum(n) AS copies, count(*) AS versions
  FROM (SELECT *, count(*) AS n FROM courses GROUP BY ALL) GROUP BY id HAVING sum(n) > 1 OR id IS NULL
)
