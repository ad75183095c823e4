-- Rides of each car less than two hours apart form a shift.
WITH rides AS (SELECT DISTINCT id, car_id, start, bill FROM courses),
ordered AS (SELECT *, lag(start) OVER (PARTITION BY car_id ORDER BY start NULLS FIRST, id) AS previous FROM rides),
numbered AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR start - previous >= INTERVAL 2 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY car_id ORDER BY start NULLS FIRST, id) AS shift
  FROM ordered
),
shifts AS (
  SELECT car_id, min(start) AS shift_start, max(start) AS last_start, count(*) AS rides,
         sum(bill)::DECIMAL(20,2) AS total_bill
  FROM numbered GROUP BY car_id, CASE WHEN start IS NOT NULL THEN shift END
)
SELECT *, lag(last_start) OVER (PARTITION BY car_id ORDER BY shift_start NULLS FIRST) AS previous_start FROM shifts
