-- Every account with its existing photos and the distinct likes and comments on them.
WITH links AS (SELECT DISTINCT account_id, photo_id FROM accounts_photos WHERE photo_id IN (SELECT id FROM photos))
SELECT a.id AS account_id, a.username,
       (SELECT count(*) FROM links k WHERE k.account_id = a.id) AS photos_count,
       (SELECT count(DISTINCT l.id) FROM links k JOIN likes l USING (photo_id) WHERE k.account_id = a.id) AS likes_received,
       (SELECT count(DISTINCT c.id) FROM links k JOIN comments c USING (photo_id) WHERE k.account_id = a.id) AS comments_received
FROM accounts a
