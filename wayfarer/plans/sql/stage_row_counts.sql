-- Rows at each stage of the user-keyed run.
WITH cs AS (SELECT DISTINCT * FROM sessions),
counts AS (
    SELECT user_id,
           count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2023-01-04 00:00:00') AS recent,
           count(*) AS n
    FROM cs WHERE user_id IS NOT NULL GROUP BY user_id),
members AS (SELECT * FROM counts WHERE recent >= 7 AND user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
SELECT 'users_loaded' AS stage, count(*)::BIGINT AS rows FROM users
UNION ALL SELECT 'sessions_loaded', count(*) FROM sessions
UNION ALL SELECT 'flights_loaded', count(*) FROM flights
UNION ALL SELECT 'hotels_loaded', count(*) FROM hotels
UNION ALL SELECT 'users_clean', count(*) FROM (SELECT DISTINCT * FROM users)
UNION ALL SELECT 'sessions_clean', count(*) FROM cs
UNION ALL SELECT 'flights_clean', count(*) FROM (SELECT DISTINCT * FROM flights)
UNION ALL SELECT 'hotels_clean', count(*) FROM (SELECT DISTINCT * FROM hotels)
UNION ALL SELECT 'cohort_users', count(*) FROM members
UNION ALL SELECT 'cohort_sessions', coalesce(sum(n), 0)::BIGINT FROM members
UNION ALL SELECT 'feature_rows', count(*) FROM members
