-- Distinct rides numbered 1, 2, ... by start time (unknown last), then ride id.
SELECT CAST(id AS BIGINT) AS ride_id,
       CAST(row_number() OVER (ORDER BY start ASC NULLS LAST, id ASC) AS BIGINT) AS seq
FROM (SELECT id, min(start) AS start FROM courses WHERE id IS NOT NULL GROUP BY id)
