-- Flight and hotel rows whose trip appears in a session of an active user.
WITH active AS (
    SELECT user_id FROM sessions
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
      AND (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2023-01-04 00:00:00'
    GROUP BY user_id HAVING count(*) >= 7),
trips AS (
    SELECT DISTINCT trip_id FROM sessions
    WHERE trip_id IS NOT NULL AND user_id IN (SELECT user_id FROM active))
SELECT 'flights' AS source, trip_id, user_id FROM flights WHERE trip_id IN (SELECT trip_id FROM trips)
UNION ALL
SELECT 'hotels' AS source, trip_id, user_id FROM hotels WHERE trip_id IN (SELECT trip_id FROM trips)
