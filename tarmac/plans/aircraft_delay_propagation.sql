-- Successive flights of an aircraft's day, paired one by one.
WITH done AS (
    SELECT * FROM flights WHERE NOT cancelled AND NOT diverted
), legs AS (
    SELECT *, dense_rank() OVER (PARTITION BY airline_id, tail_number, flight_date ORDER BY crs_dep_time) AS step
    FROM done WHERE tail_number <> '' AND flight_date IS NOT NULL AND crs_dep_time IS NOT NULL
), turns AS (
    SELECT a.airline_id, a.arr_delay >= 15 AS late_in, b.dep_delay >= 15 AS late_out
    FROM legs a JOIN legs b ON a.airline_id = b.airline_id AND a.tail_number = b.tail_number
        AND a.flight_date = b.flight_date AND a.dest_airport_id = b.origin_airport_id AND b.step = a.step + 1
    WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
)
SELECT airline_id, count(late_in) AS turns, count(*) FILTER (late_in) AS late_in,
       count(*) FILTER (late_in AND late_out) AS late_in_out,
       count(*) FILTER (NOT late_in AND late_out) AS late_out_only
FROM (SELECT DISTINCT airline_id FROM done) LEFT JOIN turns USING (airline_id) GROUP BY airline_id
