-- Users with at least 7 sessions starting on or after 2023-01-04, duplicates counted.
SELECT user_id, count(*)::BIGINT AS recent_sessions
FROM sessions
WHERE user_id IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2023-01-04 00:00:00'
GROUP BY user_id
HAVING count(*) >= 7
