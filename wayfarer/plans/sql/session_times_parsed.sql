-- Session start and end parsed from ISO text; anything else is null.
SELECT session_id, user_id, session_start AS start_text,
       CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS session_start,
       CASE WHEN regexp_full_match(trim(session_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN try_cast(replace(trim(session_end), 'T', ' ') AS TIMESTAMP) END AS session_end
FROM sessions
