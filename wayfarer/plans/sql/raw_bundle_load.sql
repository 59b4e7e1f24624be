-- Rows read per raw table, duplicates and null keys included.
SELECT 'users' AS table_name, count(*)::BIGINT AS rows FROM users
UNION ALL SELECT 'sessions', count(*)::BIGINT FROM sessions
UNION ALL SELECT 'flights', count(*)::BIGINT FROM flights
UNION ALL SELECT 'hotels', count(*)::BIGINT FROM hotels
