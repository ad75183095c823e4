-- Text values longer than declared: length after removing trailing blanks; the untrimmed length is reported.
SELECT DISTINCT 'accounts' AS table_name, id, 'username' AS column_name, CAST(length(username) AS INTEGER) AS length FROM accounts WHERE length(rtrim(username)) > 30
UNION
SELECT DISTINCT 'accounts' AS table_name, id, 'password' AS column_name, CAST(length(password) AS INTEGER) AS length FROM accounts WHERE length(rtrim(password)) > 30
UNION
SELECT DISTINCT 'accounts' AS table_name, id, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM accounts WHERE length(rtrim(email)) > 50
UNION
SELECT DISTINCT 'accounts' AS table_name, id, 'gender' AS column_name, CAST(length(gender) AS INTEGER) AS length FROM accounts WHERE length(rtrim(gender)) > 1
UNION
SELECT DISTINCT 'accounts' AS table_name, id, 'job_title' AS column_name, CAST(length(job_title) AS INTEGER) AS length FROM accounts WHERE length(rtrim(job_title)) > 40
UNION
SELECT DISTINCT 'accounts' AS table_name, id, 'ip' AS column_name, CAST(length(ip) AS INTEGER) AS length FROM accounts WHERE length(rtrim(ip)) > 30
UNION
SELECT DISTINCT 'addresses' AS table_name, id, 'street' AS column_name, CAST(length(street) AS INTEGER) AS length FROM addresses WHERE length(rtrim(street)) > 30
UNION
SELECT DISTINCT 'addresses' AS table_name, id, 'town' AS column_name, CAST(length(town) AS INTEGER) AS length FROM addresses WHERE length(rtrim(town)) > 30
UNION
SELECT DISTINCT 'addresses' AS table_name, id, 'country' AS column_name, CAST(length(country) AS INTEGER) AS length FROM addresses WHERE length(rtrim(country)) > 30
UNION
SELECT DISTINCT 'comments' AS table_name, id, 'content' AS column_name, CAST(length(content) AS INTEGER) AS length FROM comments WHERE length(rtrim(content)) > 255
UNION
SELECT DISTINCT 'taxi_addresses' AS table_name, id, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM taxi_addresses WHERE length(rtrim(name)) > 100
UNION
SELECT DISTINCT 'riders' AS table_name, id, 'full_name' AS column_name, CAST(length(full_name) AS INTEGER) AS length FROM riders WHERE length(rtrim(full_name)) > 50
UNION
SELECT DISTINCT 'riders' AS table_name, id, 'phone_number' AS column_name, CAST(length(phone_number) AS INTEGER) AS length FROM riders WHERE length(rtrim(phone_number)) > 20
UNION
SELECT DISTINCT 'drivers' AS table_name, id, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM drivers WHERE length(rtrim(first_name)) > 30
UNION
SELECT DISTINCT 'drivers' AS table_name, id, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM drivers WHERE length(rtrim(last_name)) > 30
UNION
SELECT DISTINCT 'cars' AS table_name, id, 'make' AS column_name, CAST(length(make) AS INTEGER) AS length FROM cars WHERE length(rtrim(make)) > 20
UNION
SELECT DISTINCT 'cars' AS table_name, id, 'model' AS column_name, CAST(length(model) AS INTEGER) AS length FROM cars WHERE length(rtrim(model)) > 20
UNION
SELECT DISTINCT 'cars' AS table_name, id, 'condition' AS column_name, CAST(length(condition) AS INTEGER) AS length FROM cars WHERE length(rtrim(condition)) > 1
