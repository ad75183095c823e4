-- Missing values per declared NOT NULL social column, copies included.
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
  SELECT 'accounts' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM accounts
  UNION ALL SELECT 'accounts', 'username', count(*) FILTER (WHERE username IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'password', count(*) FILTER (WHERE password IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'email', count(*) FILTER (WHERE email IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'age', count(*) FILTER (WHERE age IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'job_title', count(*) FILTER (WHERE job_title IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'ip', count(*) FILTER (WHERE ip IS NULL) FROM accounts
  UNION ALL SELECT 'addresses', 'id', count(*) FILTER (WHERE id IS NULL) FROM addresses
  UNION ALL SELECT 'addresses', 'street', count(*) FILTER (WHERE street IS NULL) FROM addresses
  UNION ALL SELECT 'addresses', 'town', count(*) FILTER (WHERE town IS NULL) FROM addresses
  UNION ALL SELECT 'addresses', 'country', count(*) FILTER (WHERE country IS NULL) FROM addresses
  UNION ALL SELECT 'addresses', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM addresses
  UNION ALL SELECT 'photos', 'id', count(*) FILTER (WHERE id IS NULL) FROM photos
  UNION ALL SELECT 'photos', 'capture_date', count(*) FILTER (WHERE capture_date IS NULL) FROM photos
  UNION ALL SELECT 'photos', 'views', count(*) FILTER (WHERE views IS NULL) FROM photos
  UNION ALL SELECT 'comments', 'id', count(*) FILTER (WHERE id IS NULL) FROM comments
  UNION ALL SELECT 'comments', 'content', count(*) FILTER (WHERE content IS NULL) FROM comments
  UNION ALL SELECT 'comments', 'published_on', count(*) FILTER (WHERE published_on IS NULL) FROM comments
  UNION ALL SELECT 'comments', 'photo_id', count(*) FILTER (WHERE photo_id IS NULL) FROM comments
  UNION ALL SELECT 'accounts_photos', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM accounts_photos
  UNION ALL SELECT 'accounts_photos', 'photo_id', count(*) FILTER (WHERE photo_id IS NULL) FROM accounts_photos
  UNION ALL SELECT 'likes', 'id', count(*) FILTER (WHERE id IS NULL) FROM likes
  UNION ALL SELECT 'likes', 'photo_id', count(*) FILTER (WHERE photo_id IS NULL) FROM likes
  UNION ALL SELECT 'likes', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM likes
)
