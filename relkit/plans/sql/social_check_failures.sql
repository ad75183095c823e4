-- Social rows whose CHECK rules are false (NULL passes).
SELECT DISTINCT 'accounts' AS table_name, id, 'gender_in_m_f' AS rule_name FROM accounts WHERE NOT (gender IN ('M', 'F'))
UNION
SELECT DISTINCT 'accounts', id, 'age_range' FROM accounts WHERE NOT (age BETWEEN 0 AND 2147483647)
UNION
SELECT DISTINCT 'photos', id, 'views_non_negative' FROM photos WHERE NOT (views >= 0)
