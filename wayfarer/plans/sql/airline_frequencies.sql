-- Flight rows per stored airline name, ranked by count then name.
SELECT trip_airline, flights,
       (row_number() OVER (ORDER BY flights DESC, trip_airline ASC))::INTEGER AS rank
FROM (SELECT trip_airline, count(*)::BIGINT AS flights FROM flights
      WHERE trip_airline IS NOT NULL GROUP BY trip_airline)
