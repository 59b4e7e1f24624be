-- Whole 24-hour periods between check-in and check-out, at least 0.
SELECT trip_id, check_in, check_out,
       CASE WHEN check_in IS NOT NULL AND check_out IS NOT NULL
            THEN greatest(floor((epoch_us(check_out) - epoch_us(check_in)) / 86400000000), 0)::BIGINT END AS nights
FROM (
    SELECT trip_id,
           CASE WHEN regexp_full_match(trim(check_in_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) END AS check_in,
           CASE WHEN regexp_full_match(trim(check_out_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_out_time), 'T', ' ') AS TIMESTAMP) END AS check_out
    FROM hotels)
