-- Per user: session rows, cancellation share and share offered any discount.
SELECT user_id, count(*)::BIGINT AS total_sessions,
       avg(CASE WHEN coalesce(lower(trim(cancellation)) = 'true', false) THEN 1.0 ELSE 0.0 END) AS cancellation_rate,
       avg(CASE WHEN coalesce(lower(trim(flight_discount)) = 'true', false)
                  OR coalesce(lower(trim(hotel_discount)) = 'true', false) THEN 1.0 ELSE 0.0 END) AS discount_usage_rate
FROM sessions
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id
