-- Rows kept per table after removing exact duplicates, and unreadable time texts in them.
SELECT 'users' AS table_name, count(*)::BIGINT AS rows, 0::BIGINT AS bad_times FROM (SELECT DISTINCT * FROM users)
UNION ALL
SELECT 'sessions', count(*)::BIGINT,
       (count(*) FILTER (WHERE session_start IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            AND try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))
      + count(*) FILTER (WHERE session_end IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(session_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            AND try_cast(replace(trim(session_end), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)))::BIGINT
FROM (SELECT DISTINCT * FROM sessions)
UNION ALL
SELECT 'flights', count(*)::BIGINT, 0::BIGINT FROM (SELECT DISTINCT * FROM flights)
UNION ALL
SELECT 'hotels', count(*)::BIGINT,
       (count(*) FILTER (WHERE check_in_time IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(check_in_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            AND try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))
      + count(*) FILTER (WHERE check_out_time IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(check_out_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            AND try_cast(replace(trim(check_out_time), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)))::BIGINT
FROM (SELECT DISTINCT * FROM hotels)
