-- Whole 24-hour hotel nights per user, exact duplicates removed.
WITH h AS (SELECT DISTINCT * FROM hotels),
stays AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(check_in_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_in_time), 'T', ' ') AS TIMESTAMP) END AS ci,
           CASE WHEN regexp_full_match(trim(check_out_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
                THEN try_cast(replace(trim(check_out_time), 'T', ' ') AS TIMESTAMP) END AS co
    FROM h WHERE user_id IS NOT NULL)
SELECT user_id,
       coalesce(sum(CASE WHEN ci IS NOT NULL AND co IS NOT NULL
                         THEN greatest(floor((epoch_us(co) - epoch_us(ci)) / 86400000000), 0) END), 0)::BIGINT AS total_nights
FROM stays GROUP BY user_id
