-- Every raw session of an active user, at any date.
WITH active AS (
    SELECT user_id FROM sessions
    WHERE user_id IS NOT NULL
      AND (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2023-01-04 00:00:00'
    GROUP BY user_id HAVING count(*) >= 7)
SELECT session_id, user_id, trip_id, session_start
FROM sessions WHERE user_id IN (SELECT user_id FROM active)
