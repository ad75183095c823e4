-- Social foreign-key values that name no parent row, with the number of child rows holding them.
SELECT table_name, column_name, CAST(missing_id AS BIGINT) AS missing_id, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'addresses' AS table_name, 'account_id' AS column_name, account_id AS missing_id, count(*) AS rows
  FROM addresses c WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.id = c.account_id) GROUP BY account_id
  UNION ALL
  SELECT 'comments', 'photo_id', photo_id, count(*)
  FROM comments c WHERE photo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM photos p WHERE p.id = c.photo_id) GROUP BY photo_id
  UNION ALL
  SELECT 'accounts_photos', 'account_id', account_id, count(*)
  FROM accounts_photos c WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.id = c.account_id) GROUP BY account_id
  UNION ALL
  SELECT 'accounts_photos', 'photo_id', photo_id, count(*)
  FROM accounts_photos c WHERE photo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM photos p WHERE p.id = c.photo_id) GROUP BY photo_id
  UNION ALL
  SELECT 'likes', 'photo_id', photo_id, count(*)
  FROM likes c WHERE photo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM photos p WHERE p.id = c.photo_id) GROUP BY photo_id
  UNION ALL
  SELECT 'likes', 'account_id', account_id, count(*)
  FROM likes c WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.id = c.account_id) GROUP BY account_id
)
