-- Rows written to each silver table.
SELECT 'users' AS table_name, count(DISTINCT user_id)::BIGINT AS rows
FROM sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL
UNION ALL SELECT 'sessions', count(*)::BIGINT FROM sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL
UNION ALL SELECT 'flights', count(*)::BIGINT FROM flights WHERE trip_id IS NOT NULL
UNION ALL SELECT 'hotels', count(*)::BIGINT FROM hotels WHERE trip_id IS NOT NULL
