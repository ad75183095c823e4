-- Rows before and after deleting photos captured before 2023 and their comments, likes and links.
WITH gone AS (SELECT DISTINCT id FROM photos WHERE capture_date < TIMESTAMP '2023-01-01 00:00:00'),
counts AS (
  SELECT 'photos' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE capture_date < TIMESTAMP '2023-01-01 00:00:00') AS rows_deleted FROM photos
  UNION ALL
  SELECT 'comments', count(*), count(*) FILTER (WHERE photo_id IN (SELECT id FROM gone)) FROM comments
  UNION ALL
  SELECT 'likes', count(*), count(*) FILTER (WHERE photo_id IN (SELECT id FROM gone)) FROM likes
  UNION ALL
  SELECT 'accounts_photos', count(*), count(*) FILTER (WHERE photo_id IN (SELECT id FROM gone)) FROM accounts_photos)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM counts
