-- Sessions, flights and hotels per user over all time, exact duplicates removed.
WITH s AS (SELECT DISTINCT * FROM sessions), f AS (SELECT DISTINCT * FROM flights), h AS (SELECT DISTINCT * FROM hotels),
parts AS (
    SELECT user_id, 1 AS s, 0 AS f, 0 AS h FROM s WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, 0, 1, 0 FROM f WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, 0, 0, 1 FROM h WHERE user_id IS NOT NULL)
SELECT user_id, sum(s)::BIGINT AS sessions, sum(f)::BIGINT AS flights, sum(h)::BIGINT AS hotels
FROM parts GROUP BY user_id
