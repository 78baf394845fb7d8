-- True 95th percentile and late share per airline, per route, and per airline on a route.
WITH done AS (
  SELECT origin_airport_id, dest_airport_id, airline_id, arr_delay FROM flights
  WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
)
SELECT CASE WHEN grouping(airline_id) = 1 THEN 'route' WHEN grouping(origin_airport_id) = 1 THEN 'carrier' ELSE 'route_carrier' END AS kind,
       origin_airport_id, dest_airport_id, airline_id, count(*) AS num_flights,
       quantile_cont(arr_delay::DOUBLE, 0.95) AS p95_delay,
       count(*) FILTER (arr_delay >= 15) / count(*) AS late_share
FROM done
GROUP BY GROUPING SETS ((airline_id), (origin_airport_id, dest_airport_id), (origin_airport_id, dest_airport_id, airline_id))
