-- Cancelled trips of active users by days of notice; repeated booking rows count once.
WITH ss AS (
    SELECT user_id, trip_id, coalesce(lower(trim(cancellation)) = 'true', false) AS cancelled,
           CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
active AS (SELECT user_id FROM ss WHERE ts >= TIMESTAMP '2023-01-04' GROUP BY user_id HAVING count(*) >= 7),
trips AS (
    SELECT trip_id, CAST(min(ts) AS DATE) AS day FROM ss
    WHERE cancelled AND trip_id IS NOT NULL AND user_id IN (SELECT user_id FROM active) GROUP BY trip_id),
f AS (
    SELECT trip_id, min(CAST(departure_time AS DATE)) AS day,
           sum(CASE WHEN regexp_full_match(trim(base_fare_usd), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(trim(base_fare_usd) AS DOUBLE) ELSE 0 END) AS fare
    FROM (SELECT DISTINCT * FROM flights) GROUP BY trip_id),
h AS (
    SELECT trip_id, min(CASE WHEN regexp_full_match(trim(check_in_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                             THEN CAST(try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) AS DATE) END) AS day,
           sum(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END) AS spend
    FROM (SELECT DISTINCT * FROM hotels) GROUP BY trip_id)
SELECT CAST(date_diff('day', t.day, CASE WHEN f.day IS NULL THEN h.day WHEN h.day IS NULL THEN f.day
                                         ELSE least(f.day, h.day) END) AS INTEGER) AS notice_days,
       count(*) AS trips, coalesce(sum(f.fare), 0.0) AS base_fare, coalesce(sum(h.spend), 0.0) AS hotel_spend
FROM trips t LEFT JOIN f ON t.trip_id = f.trip_id LEFT JOIN h ON t.trip_id = h.trip_id
GROUP BY 1
