-- Airline names with `Air Lines` spelled `Airlines`.
SELECT trip_id, trip_airline AS raw_airline, replace(trip_airline, 'Air Lines', 'Airlines') AS trip_airline
FROM flights
