-- Rule: user ids of the users table are never null.
SELECT 'not_null' AS rule, 'user_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS unexpected_count,
       count(*) FILTER (WHERE user_id IS NULL) = 0 AS success
FROM users
