-- Distinct user-trip pairings of sessions with their row counts and any cancellation.
SELECT user_id, trip_id, count(*)::BIGINT AS sessions,
       bool_or(coalesce(lower(trim(cancellation)) = 'true', false)) AS cancelled
FROM sessions
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND trip_id IS NOT NULL
GROUP BY user_id, trip_id
