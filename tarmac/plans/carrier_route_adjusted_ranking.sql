-- Every flight compared with the mean of its route.
WITH done AS (
    SELECT airline_id, arr_delay, avg(arr_delay) OVER (PARTITION BY origin_airport_id, dest_airport_id) AS route_mean
    FROM flights WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
), carriers AS (
    SELECT airline_id, count(*) AS num_flights, avg(arr_delay) AS mean_delay, avg(route_mean) AS expected_delay,
           round(avg(arr_delay) - avg(route_mean), 6) + 0.0 AS excess_delay
    FROM done GROUP BY airline_id
)
SELECT CAST(row_number() OVER (ORDER BY excess_delay, airline_id) AS INTEGER) AS rank, * FROM carriers
