-- Trip-keyed features at the first of each month, each computed anew from the rows recorded before it.
WITH dates AS (SELECT CAST(d AS DATE) AS snapshot
               FROM range(DATE '2023-02-01', DATE '2023-09-02', INTERVAL 1 MONTH) t(d)),
ss AS (
    SELECT user_id, trip_id, coalesce(lower(trim(cancellation)) = 'true', false) AS cancelled,
           coalesce(lower(trim(flight_discount)) = 'true', false)
             OR coalesce(lower(trim(hotel_discount)) = 'true', false) AS discounted,
           CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
seen AS (SELECT snapshot, ss.* FROM dates JOIN ss ON ts < snapshot),
stays AS (
    SELECT trip_id, booking_date,
           CASE WHEN regexp_full_match(trim(check_in_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) END AS ci,
           CASE WHEN regexp_full_match(trim(check_out_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_out_time), 'T', ' ') AS TIMESTAMP) END AS co
    FROM hotels WHERE trip_id IS NOT NULL),
bookings AS (
    SELECT trip_id, booking_date, 0 AS n,
           CASE WHEN regexp_full_match(trim(checked_bags), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(checked_bags) AS DOUBLE) ELSE 0 END AS b,
           CASE WHEN regexp_full_match(trim(base_fare_usd), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(base_fare_usd) AS DOUBLE) ELSE 0 END AS f
    FROM flights WHERE trip_id IS NOT NULL
    UNION ALL
    SELECT trip_id, booking_date,
           coalesce(greatest(date_diff('day', CAST(ci AS DATE), CAST(co AS DATE))
                             + CASE WHEN co - date_trunc('day', co) > INTERVAL 12 HOUR THEN 1 ELSE 0 END, 0), 0)
             * CASE WHEN ci IS NULL OR co IS NULL THEN 0 ELSE 1 END, 0, 0
    FROM stays),
travelled AS (
    SELECT p.snapshot, p.user_id, sum(n) AS n, sum(b) AS b, sum(f) AS f
    FROM (SELECT DISTINCT snapshot, user_id, trip_id FROM seen) p
    JOIN bookings k ON p.trip_id = k.trip_id AND k.booking_date < p.snapshot GROUP BY ALL),
behaved AS (
    SELECT snapshot, user_id, count(*) AS sessions, avg(cancelled::INT) AS c, avg(discounted::INT) AS d
    FROM seen GROUP BY ALL HAVING count(*) FILTER (WHERE ts >= TIMESTAMP '2023-01-04') >= 7)
SELECT a.snapshot, a.user_id, a.sessions AS total_sessions, a.c AS cancellation_rate, a.d AS discount_usage_rate,
       coalesce(t.n, 0)::BIGINT AS total_nights, coalesce(t.b, 0.0)::DOUBLE AS total_checked_bags,
       coalesce(t.f, 0.0)::DOUBLE AS total_base_fare
FROM behaved a LEFT JOIN travelled t ON a.snapshot = t.snapshot AND a.user_id = t.user_id
