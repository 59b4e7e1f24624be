-- Trips on which sessions and bookings disagree, one row per trip and issue.
WITH s AS (
    SELECT trip_id, user_id, coalesce(lower(trim(flight_booked)) = 'true', false) AS f,
           coalesce(lower(trim(hotel_booked)) = 'true', false) AS h
    FROM sessions WHERE trip_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL),
t AS (SELECT trip_id, bool_or(f) AS f, bool_or(h) AS h FROM s GROUP BY trip_id),
b AS (
    SELECT trip_id, user_id FROM flights WHERE trip_id IS NOT NULL
    UNION ALL
    SELECT trip_id, user_id FROM hotels WHERE trip_id IS NOT NULL),
fl AS (SELECT DISTINCT trip_id FROM flights WHERE trip_id IS NOT NULL),
ho AS (SELECT DISTINCT trip_id FROM hotels WHERE trip_id IS NOT NULL)
SELECT DISTINCT trip_id, 'no_session' AS issue FROM b ANTI JOIN t USING (trip_id)
UNION ALL SELECT trip_id, 'flight_missing' FROM t ANTI JOIN fl USING (trip_id) WHERE f
UNION ALL SELECT trip_id, 'flight_unflagged' FROM t SEMI JOIN fl USING (trip_id) WHERE NOT f
UNION ALL SELECT trip_id, 'hotel_missing' FROM t ANTI JOIN ho USING (trip_id) WHERE h
UNION ALL SELECT trip_id, 'hotel_unflagged' FROM t SEMI JOIN ho USING (trip_id) WHERE NOT h
UNION ALL
SELECT DISTINCT b.trip_id, 'other_user' FROM b SEMI JOIN t USING (trip_id)
WHERE b.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.trip_id = b.trip_id AND s.user_id = b.user_id)
