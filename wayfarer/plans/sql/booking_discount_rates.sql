-- Discount rate of every flight and hotel booking.
SELECT 'flights' AS source, user_id, trip_id,
       CASE WHEN discount_amount IS NOT NULL AND NOT isnan(discount_amount) AND total_amount IS NOT NULL
                 AND NOT isnan(total_amount) AND total_amount <> 0
            THEN discount_amount / total_amount END AS discount_rate
FROM flights
UNION ALL
SELECT 'hotels' AS source, user_id, trip_id,
       CASE WHEN discount_amount IS NOT NULL AND NOT isnan(discount_amount) AND total_amount IS NOT NULL
                 AND NOT isnan(total_amount) AND total_amount <> 0
            THEN discount_amount / total_amount END AS discount_rate
FROM hotels
