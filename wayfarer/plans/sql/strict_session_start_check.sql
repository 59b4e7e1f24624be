-- Unreadable session start texts with their row counts.
SELECT session_start AS bad_value, count(*)::BIGINT AS rows
FROM sessions
WHERE session_start IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) IS NULL
GROUP BY session_start
