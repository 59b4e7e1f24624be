-- Rule: user ids of the users table are unique; every row of a repeated id is unexpected.
WITH g AS (SELECT user_id, count(*) AS n FROM users GROUP BY user_id)
SELECT 'unique' AS rule, 'user_id' AS column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE user_id IS NOT NULL AND n > 1), 0)::BIGINT AS unexpected_count,
       coalesce(sum(n) FILTER (WHERE user_id IS NOT NULL AND n > 1), 0) = 0 AS success
FROM g
