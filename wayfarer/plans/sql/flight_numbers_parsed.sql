-- Checked bags and base fare read from decimal text; anything else is null.
SELECT trip_id, checked_bags AS bags_text, base_fare_usd AS fare_text,
       CASE WHEN regexp_full_match(trim(checked_bags), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(checked_bags) AS DOUBLE) END AS checked_bags,
       CASE WHEN regexp_full_match(trim(base_fare_usd), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(base_fare_usd) AS DOUBLE) END AS base_fare_usd
FROM flights
