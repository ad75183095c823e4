-- Accounts that disappear into the oldest one of the same name, with what moves.
SELECT a.id AS old_id, first.id AS kept_id,
       (SELECT count(*) FROM addresses d WHERE d.account_id = a.id) AS addresses_moved,
       (SELECT count(DISTINCT photo_id) FROM accounts_photos p WHERE p.account_id = a.id) AS photos_moved,
       (SELECT count(DISTINCT l.id) FROM likes l WHERE l.account_id = a.id) AS likes_moved
FROM accounts a
JOIN (SELECT username, min(id) AS id FROM accounts GROUP BY username) first ON first.username = a.username AND first.id < a.id
