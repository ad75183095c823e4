-- One row per distinct like id whose photo and account exist.
SELECT DISTINCT id, photo_id, account_id FROM likes l
WHERE photo_id IN (SELECT id FROM photos) AND account_id IN (SELECT id FROM accounts)
