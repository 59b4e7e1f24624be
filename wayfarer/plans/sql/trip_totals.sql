-- Per trip: recomputed hotel nights, checked bags and base fare over its booking rows.
WITH fl AS (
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
    FROM st)
SELECT trip_id, sum(n)::BIGINT AS total_nights, sum(b)::DOUBLE AS total_checked_bags, sum(f)::DOUBLE AS total_base_fare
FROM (SELECT * FROM fl UNION ALL SELECT * FROM ho)
GROUP BY trip_id
