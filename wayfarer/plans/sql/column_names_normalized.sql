-- Stored and normalized column names of the four raw tables.
SELECT table_name, ordinal_position::INTEGER AS position, column_name AS raw_name,
       lower(trim(column_name)) AS column_name
FROM information_schema.columns
WHERE table_name IN ('users', 'sessions', 'flights', 'hotels')
