-- Missing values per column of the four raw tables; NaN counts in float columns.
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'birthdate' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE birthdate IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'gender' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'married' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE married IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'has_children' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE has_children IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_country' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE home_country IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_city' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE home_city IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_airport' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE home_airport IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'users' AS table_name, 'sign_up_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE sign_up_date IS NULL)::BIGINT AS missing FROM users
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE session_id IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'user_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_start' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE session_start IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_end' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE session_end IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'flight_discount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE flight_discount IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'hotel_discount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE hotel_discount IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'flight_discount_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE flight_discount_amount IS NULL OR isnan(flight_discount_amount))::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'hotel_discount_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE hotel_discount_amount IS NULL OR isnan(hotel_discount_amount))::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'flight_booked' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE flight_booked IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'hotel_booked' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE hotel_booked IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'page_clicks' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE page_clicks IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'cancellation' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE cancellation IS NULL)::BIGINT AS missing FROM sessions
UNION ALL
SELECT 'flights' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'user_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'origin_airport' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE origin_airport IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE destination IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE destination_airport IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'seats' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE seats IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'return_flight_booked' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE return_flight_booked IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'departure_time' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE departure_time IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'return_time' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE return_time IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'checked_bags' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE checked_bags IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'trip_airline' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE trip_airline IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport_lat' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE destination_airport_lat IS NULL OR isnan(destination_airport_lat))::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport_lon' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE destination_airport_lon IS NULL OR isnan(destination_airport_lon))::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'base_fare_usd' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE base_fare_usd IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'booking_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE booking_date IS NULL)::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'discount_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE discount_amount IS NULL OR isnan(discount_amount))::BIGINT AS missing FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'total_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount))::BIGINT AS missing FROM flights
UNION ALL
SELECT 'hotels' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'user_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'hotel_name' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE hotel_name IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'nights' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE nights IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'rooms' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE rooms IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'check_in_time' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE check_in_time IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'check_out_time' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE check_out_time IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'hotel_per_room_usd' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE hotel_per_room_usd IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'booking_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE booking_date IS NULL)::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'discount_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE discount_amount IS NULL OR isnan(discount_amount))::BIGINT AS missing FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'total_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount))::BIGINT AS missing FROM hotels
