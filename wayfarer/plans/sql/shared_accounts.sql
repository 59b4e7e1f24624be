-- Accounts with at least two sessions open at one moment, by comparing every pair of an account's sessions.
WITH parsed AS (
    SELECT user_id, session_id,
           CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS s,
           CASE WHEN regexp_full_match(trim(session_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_end), 'T', ' ') AS TIMESTAMP) END AS e
    FROM sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
merged AS (SELECT user_id, session_id, min(s) AS s, max(e) AS e FROM parsed WHERE e > s GROUP BY ALL),
-- A peak is reached when a session starts, so it is enough to look at the starts.
at_start AS (
    SELECT a.user_id, a.session_id, a.s, count(*) AS open
    FROM merged a JOIN merged b ON a.user_id = b.user_id AND b.s <= a.s AND b.e > a.s GROUP BY ALL),
peaks AS (
    SELECT user_id, max(open) AS peak, arg_min(s, (-open, s)) AS peak_start FROM at_start GROUP BY user_id),
overlapping AS (
    SELECT user_id, count(DISTINCT session_id) AS n FROM (
        SELECT a.user_id, a.session_id FROM merged a
        JOIN merged b ON a.user_id = b.user_id AND a.session_id <> b.session_id AND b.s < a.e AND b.e > a.s)
    GROUP BY user_id)
SELECT p.user_id, (SELECT count(*) FROM merged m WHERE m.user_id = p.user_id) AS sessions,
       o.n AS overlapping_sessions, p.peak AS peak_sessions, p.peak_start
FROM peaks p JOIN overlapping o ON p.user_id = o.user_id
