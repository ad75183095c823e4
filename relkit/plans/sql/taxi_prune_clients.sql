-- Riders left after deleting those without rides whose names are longer than three characters.
SELECT * FROM riders r
WHERE NOT coalesce(NOT EXISTS (SELECT 1 FROM courses c WHERE c.client_id = r.id) AND length(r.full_name) > 3, false)
