-- Base fare and hotel spend of active users' trips by month; repeated booking rows count once.
WITH active AS (
    SELECT user_id FROM sessions
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
      AND (CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END) >= TIMESTAMP '2023-01-04 00:00:00'
    GROUP BY user_id HAVING count(*) >= 7),
trips AS (
    SELECT DISTINCT trip_id FROM sessions
    WHERE trip_id IS NOT NULL AND user_id IN (SELECT user_id FROM active)),
spent AS (
    SELECT booking_date, CASE WHEN regexp_full_match(trim(base_fare_usd), '[+-]?[0-9]+(\.[0-9]+)?')
                              THEN CAST(trim(base_fare_usd) AS DOUBLE) ELSE 0 END AS fare, 0.0::DOUBLE AS spend
    FROM (SELECT DISTINCT * FROM flights) WHERE trip_id IN (SELECT trip_id FROM trips)
    UNION ALL
    SELECT booking_date, 0, CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END
    FROM (SELECT DISTINCT * FROM hotels) WHERE trip_id IN (SELECT trip_id FROM trips))
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, sum(fare) AS base_fare, sum(spend) AS hotel_spend
FROM spent GROUP BY 1
