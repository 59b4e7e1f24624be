-- Sessions starting on or after 2023-01-04.
SELECT * FROM (
    SELECT session_id, user_id, trip_id,
           CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS session_start
    FROM sessions)
WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'
