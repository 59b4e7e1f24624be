-- User-keyed feature rows marked valid or not, with the sorted failing columns.
WITH s AS (SELECT DISTINCT * FROM sessions),
f AS (SELECT DISTINCT * FROM flights),
h AS (SELECT DISTINCT * FROM hotels),
parsed AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(session_start),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(session_start), 'T', ' ') AS TIMESTAMP) END AS start_ts
    FROM s WHERE user_id IS NOT NULL
),
sess AS (
    SELECT user_id,
           count(*) FILTER (WHERE start_ts >= TIMESTAMP '2023-01-04 00:00:00') AS recent,
           count(*) AS total_sessions
    FROM parsed GROUP BY user_id
),
cohort AS (
    SELECT user_id, total_sessions FROM sess
    WHERE recent >= 7 AND user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
),
rates AS (
    SELECT user_id, CASE WHEN discount_amount IS NOT NULL AND NOT isnan(discount_amount)
                          AND total_amount IS NOT NULL AND NOT isnan(total_amount) AND total_amount <> 0
                         THEN discount_amount / total_amount END AS rate
    FROM f WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, CASE WHEN discount_amount IS NOT NULL AND NOT isnan(discount_amount)
                          AND total_amount IS NOT NULL AND NOT isnan(total_amount) AND total_amount <> 0
                         THEN discount_amount / total_amount END AS rate
    FROM h WHERE user_id IS NOT NULL
),
avg_rate AS (SELECT user_id, avg(rate) AS r FROM rates GROUP BY user_id),
stays AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(check_in_time),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) END AS ci,
           CASE WHEN regexp_full_match(trim(check_out_time),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_out_time), 'T', ' ') AS TIMESTAMP) END AS co
    FROM h WHERE user_id IS NOT NULL
),
nights AS (
    SELECT user_id,
           sum(CASE WHEN ci IS NOT NULL AND co IS NOT NULL
                    THEN greatest(floor((epoch_us(co) - epoch_us(ci)) / 86400000000), 0) END) AS n
    FROM stays GROUP BY user_id
),
fc AS (SELECT user_id, count(*) AS n FROM f WHERE user_id IS NOT NULL GROUP BY user_id),
hc AS (SELECT user_id, count(*) AS n FROM h WHERE user_id IS NOT NULL GROUP BY user_id),
feats AS (
    SELECT c.user_id, c.total_sessions::BIGINT AS total_sessions, coalesce(nights.n, 0)::BIGINT AS total_nights,
           coalesce(avg_rate.r, 0.0)::DOUBLE AS avg_discount_rate,
           (coalesce(fc.n, 0) + coalesce(hc.n, 0))::BIGINT AS total_bookings
    FROM cohort c LEFT JOIN nights USING (user_id) LEFT JOIN avg_rate USING (user_id)
    LEFT JOIN fc USING (user_id) LEFT JOIN hc USING (user_id)),
checked AS (
    SELECT user_id, total_sessions, total_nights,
           CASE WHEN isnan(avg_discount_rate) THEN 0.0 ELSE avg_discount_rate END AS avg_discount_rate,
           total_bookings FROM feats),
reasoned AS (
    SELECT *, list_filter([
        CASE WHEN avg_discount_rate IS NULL OR avg_discount_rate < 0 OR avg_discount_rate > 1 THEN 'avg_discount_rate' END,
        CASE WHEN total_bookings IS NULL OR total_bookings < 0 THEN 'total_bookings' END,
        CASE WHEN total_nights IS NULL OR total_nights < 0 THEN 'total_nights' END,
        CASE WHEN total_sessions IS NULL OR total_sessions < 0 THEN 'total_sessions' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END], lambda x: x IS NOT NULL) AS reasons
    FROM checked)
SELECT user_id, total_sessions, total_nights, avg_discount_rate, total_bookings, len(reasons) = 0 AS valid, reasons
FROM reasoned
