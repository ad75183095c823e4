-- Usernames, compared exactly, held by two or more accounts.
SELECT username, CAST(count(*) AS BIGINT) AS accounts, CAST(min(id) AS BIGINT) AS lowest_id
FROM accounts
WHERE username IS NOT NULL
GROUP BY username
HAVING count(*) >= 2
