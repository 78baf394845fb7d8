-- Morning X-Y and afternoon Y-Z flight pairs two days apart, counted.
WITH cand AS (
    SELECT * FROM flights
    WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
), leg1 AS (
    SELECT origin_airport_id, dest_airport_id AS stop_airport_id, flight_date AS leg1_date, count(*) AS n1
    FROM cand WHERE year(flight_date) = 2008 AND crs_dep_time < '1200' GROUP BY ALL
), leg2 AS (
    SELECT origin_airport_id AS stop_airport_id, dest_airport_id, flight_date AS d2, count(*) AS n2
    FROM cand WHERE crs_dep_time > '1200' GROUP BY ALL
)
SELECT l1.origin_airport_id, l1.stop_airport_id, l2.dest_airport_id, l1.leg1_date,
       CAST(l1.n1 * l2.n2 AS BIGINT) AS pairs
FROM leg1 l1 JOIN leg2 l2
  ON l2.stop_airport_id = l1.stop_airport_id AND l2.d2 = CAST(l1.leg1_date + INTERVAL 2 DAY AS DATE)
