-- The seven zoo tables derived from the shared source tables, as CTEs.
owners AS (
  SELECT CAST(c_custkey + 1 AS INTEGER) AS id,
         CAST(CASE WHEN c_custkey % 10 = 9 THEN 'Shared Name' ELSE c_name END AS VARCHAR) AS name,
         CAST('555-' || c_custkey AS VARCHAR) AS phone_number,
         CAST(nullif(c_mktsegment, 'BUILDING') AS VARCHAR) AS address
  FROM customer),
animal_types AS (
  SELECT CAST(r_regionkey + 1 AS INTEGER) AS id,
         CAST(split_part('Mammals,Fish,Birds,Reptiles,Insects', ',', r_regionkey + 1) AS VARCHAR) AS animal_type
  FROM region),
cages AS (
  SELECT CAST(s_suppkey + 1 AS INTEGER) AS id, CAST(s_suppkey % 5 + 1 AS INTEGER) AS animal_type_id
  FROM supplier),
animals AS (
  SELECT CAST(p_partkey + 1 AS INTEGER) AS id,
         CAST(p_name AS VARCHAR) AS name,
         CAST(DATE '2012-01-01' + CAST(p_partkey * 37 % 3650 AS INTEGER) AS DATE) AS birthdate,
         CAST(CASE WHEN p_partkey % 4 = 0 THEN NULL ELSE p_size END AS INTEGER) AS owner_id,
         CAST(p_partkey % 5 + 1 AS INTEGER) AS animal_type_id
  FROM part),
volunteers_departments AS (
  SELECT CAST(n_nationkey + 1 AS INTEGER) AS id,
         CAST(CASE WHEN n_nationkey = 0 THEN 'Education program assistant' ELSE n_name END AS VARCHAR) AS department_name
  FROM nation WHERE n_nationkey < 8),
volunteers AS (
  SELECT CAST(c_custkey + 1 AS INTEGER) AS id,
         CAST('Volunteer ' || c_nationkey AS VARCHAR) AS name,
         CAST('556-' || c_custkey AS VARCHAR) AS phone_number,
         CAST(CASE c_custkey % 5 WHEN 0 THEN 'Sofia, ' || c_custkey || ' Elm'
                                 WHEN 1 THEN 'East Sofia , 2 Oak'
                                 WHEN 2 THEN 'Varna, 3 Ash'
                                 WHEN 3 THEN 'Sofia' END AS VARCHAR) AS address,
         CAST(CASE WHEN c_custkey % 6 = 0 THEN NULL ELSE c_custkey + 1 END AS INTEGER) AS animal_id,
         CAST(c_custkey % 8 + 1 AS INTEGER) AS department_id
  FROM customer),
animals_cages AS (
  SELECT CAST(l_suppkey + 1 AS INTEGER) AS cage_id, CAST(l_partkey + 1 AS INTEGER) AS animal_id
  FROM lineitem WHERE l_linenumber = 1)
