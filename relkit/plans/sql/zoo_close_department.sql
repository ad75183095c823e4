-- Volunteers left after deleting the Education program assistant departments.
SELECT * FROM volunteers
WHERE department_id IS NULL
   OR department_id NOT IN (SELECT id FROM volunteers_departments
                            WHERE department_name = 'Education program assistant' AND id IS NOT NULL)
