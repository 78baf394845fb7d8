-- The busiest airline's flights on the busiest route, every row of them.
WITH per AS (
    SELECT origin_airport_id, dest_airport_id, airline_id, count(*) AS n
    FROM flights GROUP BY origin_airport_id, dest_airport_id, airline_id
), route AS (
    SELECT origin_airport_id, dest_airport_id FROM per
    GROUP BY origin_airport_id, dest_airport_id
    ORDER BY sum(n) DESC, origin_airport_id, dest_airport_id LIMIT 1
), pick AS (
    SELECT p.origin_airport_id, p.dest_airport_id, p.airline_id
    FROM per p JOIN route r
      ON p.origin_airport_id = r.origin_airport_id AND p.dest_airport_id = r.dest_airport_id
    ORDER BY p.n DESC, p.airline_id LIMIT 1
)
SELECT f.year, f.month, f.day_of_month, f.day_of_week, f.flight_date, f.airline_id, f.tail_number,
       f.flight_number, f.origin_airport_id, f.origin_airport_seq_id, f.origin_city_market_id,
       f.dest_airport_id, f.dest_airport_seq_id, f.dest_city_market_id, f.crs_dep_time, f.dep_delay,
       f.crs_arr_time, f.arr_delay, f.cancelled, f.diverted, f.source_file
FROM flights f JOIN pick k
  ON f.origin_airport_id = k.origin_airport_id AND f.dest_airport_id = k.dest_airport_id
 AND f.airline_id = k.airline_id
