-- Animals after giving every ownerless one to the single owner named Customer#000000001.
SELECT id, name, birthdate,
       CASE WHEN owner_id IS NULL THEN (SELECT id FROM owners WHERE name = 'Customer#000000001') ELSE owner_id END
         AS owner_id,
       animal_type_id
FROM animals
