-- Every car's make, model and condition in id order.
SELECT make, model, condition FROM cars ORDER BY id
