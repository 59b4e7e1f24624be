-- Pearson correlation of every ordered pair of the six unscaled trip-keyed features.
WITH ss AS (
    SELECT user_id, trip_id,
           CASE WHEN regexp_full_match(trim(session_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS start_ts,
           coalesce(lower(trim(cancellation)) = 'true', false) AS cancelled,
           coalesce(lower(trim(flight_discount)) = 'true', false)
             OR coalesce(lower(trim(hotel_discount)) = 'true', false) AS discounted
    FROM sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
fl AS (
    SELECT trip_id, 0 AS n,
           coalesce(CASE WHEN regexp_full_match(trim(checked_bags), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN CAST(trim(checked_bags) AS DOUBLE) END, 0.0) AS b,
           coalesce(CASE WHEN regexp_full_match(trim(base_fare_usd), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN CAST(trim(base_fare_usd) AS DOUBLE) END, 0.0) AS f
    FROM flights WHERE trip_id IS NOT NULL),
st AS (
    SELECT trip_id,
           CASE WHEN regexp_full_match(trim(check_in_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) END AS ci,
           CASE WHEN regexp_full_match(trim(check_out_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_out_time), 'T', ' ') AS TIMESTAMP) END AS co
    FROM hotels WHERE trip_id IS NOT NULL),
ho AS (
    SELECT trip_id,
           coalesce(CASE WHEN ci IS NOT NULL AND co IS NOT NULL
                         THEN greatest(date_diff('day', CAST(ci AS DATE), CAST(co AS DATE))
                                       + CASE WHEN co - date_trunc('day', co) > INTERVAL 12 HOUR THEN 1 ELSE 0 END, 0) END, 0) AS n,
           0.0 AS b, 0.0 AS f
    FROM st),
tt AS (
    SELECT trip_id, sum(n) AS n, sum(b) AS b, sum(f) AS f
    FROM (SELECT * FROM fl UNION ALL SELECT * FROM ho) GROUP BY trip_id),
pairs AS (SELECT DISTINCT user_id, trip_id FROM ss WHERE trip_id IS NOT NULL),
ut AS (
    SELECT p.user_id, sum(tt.n) AS n, sum(tt.b) AS b, sum(tt.f) AS f
    FROM pairs p LEFT JOIN tt ON p.trip_id = tt.trip_id GROUP BY p.user_id),
feats AS (
    SELECT b.user_id, b.total_sessions, b.cancellation_rate, b.discount_usage_rate,
           coalesce(ut.n, 0)::BIGINT AS total_nights, coalesce(ut.b, 0.0)::DOUBLE AS total_checked_bags,
           coalesce(ut.f, 0.0)::DOUBLE AS total_base_fare
    FROM (SELECT user_id, count(*)::BIGINT AS total_sessions,
                 avg(CASE WHEN cancelled THEN 1.0 ELSE 0.0 END) AS cancellation_rate,
                 avg(CASE WHEN discounted THEN 1.0 ELSE 0.0 END) AS discount_usage_rate,
                 count(*) FILTER (WHERE start_ts >= TIMESTAMP '2023-01-04 00:00:00') AS recent
          FROM ss GROUP BY user_id) b
    LEFT JOIN ut ON b.user_id = ut.user_id
    WHERE b.recent >= 7),
long AS (
    UNPIVOT (SELECT user_id, total_sessions::DOUBLE AS total_sessions, cancellation_rate, discount_usage_rate,
                    total_nights::DOUBLE AS total_nights, total_checked_bags, total_base_fare FROM feats)
    ON total_sessions, cancellation_rate, discount_usage_rate, total_nights, total_checked_bags, total_base_fare
    INTO NAME feature VALUE v)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN stddev_pop(a.v) = 0 OR stddev_pop(b.v) = 0 THEN NULL
            WHEN a.feature = b.feature THEN 1.0
            ELSE greatest(-1.0, least(1.0, covar_pop(a.v, b.v) / (stddev_pop(a.v) * stddev_pop(b.v)))) END AS r
FROM long a JOIN long b ON a.user_id = b.user_id
GROUP BY a.feature, b.feature
