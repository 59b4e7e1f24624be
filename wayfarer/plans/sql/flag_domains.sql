-- Distinct raw values of the five session flags with row counts and parsed values.
SELECT column_name, raw_value, count(*)::BIGINT AS rows,
       coalesce(lower(trim(raw_value)) = 'true', false) AS parsed
FROM (
    SELECT 'flight_discount' AS column_name, flight_discount AS raw_value FROM sessions
    UNION ALL SELECT 'hotel_discount', hotel_discount FROM sessions
    UNION ALL SELECT 'flight_booked', flight_booked FROM sessions
    UNION ALL SELECT 'hotel_booked', hotel_booked FROM sessions
    UNION ALL SELECT 'cancellation', cancellation FROM sessions)
GROUP BY column_name, raw_value
