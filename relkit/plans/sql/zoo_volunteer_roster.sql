-- All volunteers by name, then animal id with unknowns last, then department.
SELECT name, phone_number, address, animal_id, department_id
FROM volunteers
ORDER BY name ASC, animal_id ASC NULLS LAST, department_id ASC
