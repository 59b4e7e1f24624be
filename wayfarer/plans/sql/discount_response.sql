-- Booking rate of active users' sessions at each discount offered, cancelling sessions left out.
WITH active AS (
    SELECT user_id FROM sessions
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
      AND (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2023-01-04 00:00:00'
    GROUP BY user_id HAVING count(*) >= 7),
offers AS (
    SELECT 'flight' AS product, lower(trim(flight_discount)) AS offered, flight_discount_amount AS amount,
           lower(trim(flight_booked)) AS booked, user_id, session_id, cancellation FROM sessions
    UNION ALL
    SELECT 'hotel', lower(trim(hotel_discount)), hotel_discount_amount, lower(trim(hotel_booked)),
           user_id, session_id, cancellation FROM sessions)
SELECT product, CASE WHEN offered = 'true' THEN amount ELSE 0 END AS discount, count(*) AS sessions,
       count(*) FILTER (booked = 'true') AS booked, count(*) FILTER (booked = 'true') / count(*) AS booking_rate
FROM offers
WHERE user_id IN (SELECT user_id FROM active) AND session_id IS NOT NULL
  AND coalesce(lower(trim(cancellation)), '') <> 'true'
  AND (coalesce(offered, '') <> 'true' OR amount IS NOT NULL AND NOT isnan(amount))
GROUP BY 1, 2
