-- Plain mean of booking discount rates per user over flights and hotels, exact duplicates removed.
WITH f AS (SELECT DISTINCT * FROM flights), h AS (SELECT DISTINCT * FROM hotels),
rates AS (
    SELECT user_id, CASE WHEN discount_amount IS NOT NULL AND NOT isnan(discount_amount) AND total_amount IS NOT NULL
                              AND NOT isnan(total_amount) AND total_amount <> 0
                         THEN discount_amount / total_amount END AS rate FROM f
    UNION ALL
    SELECT user_id, CASE WHEN discount_amount IS NOT NULL AND NOT isnan(discount_amount) AND total_amount IS NOT NULL
                              AND NOT isnan(total_amount) AND total_amount <> 0
                         THEN discount_amount / total_amount END AS rate FROM h)
SELECT user_id, avg(rate) AS avg_discount_rate
FROM rates WHERE user_id IS NOT NULL AND rate IS NOT NULL GROUP BY user_id
