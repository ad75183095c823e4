-- Ten most similar photos of every photo, by comparing all pairs that share a liker.
WITH liked AS (
    SELECT DISTINCT photo_id, account_id
    FROM likes
    WHERE photo_id IN (SELECT id FROM photos) AND account_id IN (SELECT id FROM accounts)
),
likers AS (SELECT photo_id, count(*) AS n FROM liked GROUP BY photo_id),
pairs AS (
    SELECT a.photo_id, b.photo_id AS suggested_id, count(*) AS shared_likers
    FROM liked a JOIN liked b ON a.account_id = b.account_id AND a.photo_id <> b.photo_id
    GROUP BY a.photo_id, b.photo_id
),
scored AS (
    SELECT p.photo_id, p.suggested_id, p.shared_likers,
           p.shared_likers::DOUBLE / (a.n + b.n - p.shared_likers) AS similarity
    FROM pairs p
    JOIN likers a ON a.photo_id = p.photo_id
    JOIN likers b ON b.photo_id = p.suggested_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY similarity DESC, suggested_id) AS place
    FROM scored
)
SELECT photo_id, suggested_id, place::INTEGER AS rank, shared_likers, similarity
FROM ranked
WHERE place <= 10
