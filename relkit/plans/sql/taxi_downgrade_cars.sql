-- Cars with condition C for old, worn cars other than Mercedes-Benz.
SELECT id, make, model, year, mileage,
       CASE WHEN coalesce((mileage >= 800000 OR mileage IS NULL) AND year <= 2010 AND make != 'Mercedes-Benz', false)
            THEN 'C' ELSE condition END AS condition,
       category_id
FROM cars
