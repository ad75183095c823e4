-- Account-photo links stored more than once, or with a NULL part.
SELECT account_id, photo_id, CAST(count(*) AS BIGINT) AS copies
FROM accounts_photos
GROUP BY account_id, photo_id
HAVING count(*) > 1 OR account_id IS NULL OR photo_id IS NULL
