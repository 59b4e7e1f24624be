-- One row per session id: the version with the latest readable end wins
-- (unreadable or missing ends rank first), then the one with more clicks.
WITH typed AS (
    SELECT session_id, user_id, trip_id,
           CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS session_start,
           CASE WHEN regexp_full_match(trim(session_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_end), 'T', ' ') AS TIMESTAMP) END AS session_end,
           page_clicks,
           coalesce(lower(trim(cancellation)) = 'true', false) AS cancellation
    FROM sessions
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY session_id
                                 ORDER BY session_end DESC NULLS LAST, page_clicks DESC NULLS LAST,
                                          user_id DESC, trip_id DESC, session_start DESC, cancellation DESC) AS rn
    FROM typed
)
SELECT session_id, user_id, trip_id, session_start, session_end, page_clicks, cancellation
FROM ranked WHERE rn = 1
