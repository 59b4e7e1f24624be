-- The five session flags: true only for the text `true` in any case and padding.
SELECT session_id, user_id,
       coalesce(lower(trim(flight_discount)) = 'true', false) AS flight_discount,
       coalesce(lower(trim(hotel_discount)) = 'true', false) AS hotel_discount,
       coalesce(lower(trim(flight_booked)) = 'true', false) AS flight_booked,
       coalesce(lower(trim(hotel_booked)) = 'true', false) AS hotel_booked,
       coalesce(lower(trim(cancellation)) = 'true', false) AS cancellation
FROM sessions
