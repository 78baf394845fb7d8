-- Least-delayed morning X-Y and afternoon Y-Z legs per trip and start date.
WITH cand AS (
    SELECT * FROM flights
    WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
), leg1 AS (
    SELECT origin_airport_id, dest_airport_id AS stop_airport_id, flight_date AS leg1_date,
           airline_id, flight_number, crs_dep_time, arr_delay
    FROM cand WHERE year(flight_date) = 2008 AND crs_dep_time < '1200'
    QUALIFY row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id, flight_date
        ORDER BY arr_delay, crs_dep_time, airline_id, TRY_CAST(flight_number AS BIGINT), flight_number) = 1
), leg2 AS (
    SELECT origin_airport_id AS stop_airport_id, dest_airport_id, flight_date AS d2,
           airline_id, flight_number, crs_dep_time, arr_delay
    FROM cand WHERE crs_dep_time > '1200'
    QUALIFY row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id, flight_date
        ORDER BY arr_delay, crs_dep_time, airline_id, TRY_CAST(flight_number AS BIGINT), flight_number) = 1
)
SELECT l1.origin_airport_id, l1.stop_airport_id, l2.dest_airport_id, l1.leg1_date,
       l1.airline_id AS leg1_airline_id, l1.flight_number AS leg1_flight_number,
       l1.crs_dep_time AS leg1_dep_time, l1.arr_delay AS leg1_arr_delay,
       l2.airline_id AS leg2_airline_id, l2.flight_number AS leg2_flight_number,
       l2.crs_dep_time AS leg2_dep_time, l2.arr_delay AS leg2_arr_delay
FROM leg1 l1 JOIN leg2 l2
  ON l2.stop_airport_id = l1.stop_airport_id AND l2.d2 = CAST(l1.leg1_date + INTERVAL 2 DAY AS DATE)
