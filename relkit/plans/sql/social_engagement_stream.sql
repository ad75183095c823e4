-- Per-photo distinct like and comment counts for known photos with at least one of either.
WITH l AS (SELECT photo_id, count(DISTINCT id) AS n FROM likes WHERE photo_id IN (SELECT id FROM photos) GROUP BY photo_id),
c AS (SELECT photo_id, count(DISTINCT id) AS n FROM comments WHERE photo_id IN (SELECT id FROM photos) GROUP BY photo_id)
SELECT coalesce(l.photo_id, c.photo_id) AS photo_id,
       CAST(coalesce(l.n, 0) AS BIGINT) AS likes_count,
       CAST(coalesce(c.n, 0) AS BIGINT) AS comments_count
FROM l FULL OUTER JOIN c ON l.photo_id = c.photo_id
