-- Education program assistants living in Sofia, with the address text after the city.
SELECT v.name AS volunteers, v.phone_number,
       substring(v.address, strpos(v.address, 'Sofia') + 7) AS address
FROM volunteers v JOIN volunteers_departments d ON v.department_id = d.id
WHERE d.department_name = 'Education program assistant' AND v.address LIKE '%Sofia%'
ORDER BY volunteers
