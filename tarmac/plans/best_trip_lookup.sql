-- The best two-leg trip looked up by the current codes of the first trip in key order.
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
), trips AS (
    SELECT l1.origin_airport_id, l1.stop_airport_id, l2.dest_airport_id, l1.leg1_date,
           l1.airline_id AS leg1_airline_id, l1.flight_number AS leg1_flight_number,
           l1.crs_dep_time AS leg1_dep_time, l1.arr_delay AS leg1_arr_delay,
           l2.airline_id AS leg2_airline_id, l2.flight_number AS leg2_flight_number,
           l2.crs_dep_time AS leg2_dep_time, l2.arr_delay AS leg2_arr_delay
    FROM leg1 l1 JOIN leg2 l2
      ON l2.stop_airport_id = l1.stop_airport_id AND l2.d2 = CAST(l1.leg1_date + INTERVAL 2 DAY AS DATE)
), versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), current AS (
    SELECT airport_id, upper(airport_code) AS code_key FROM versions WHERE is_latest
), code_of AS (
    SELECT airport_id, max(code_key) AS code_key FROM current GROUP BY airport_id
), first_trip AS (
    SELECT * FROM trips ORDER BY origin_airport_id, stop_airport_id, dest_airport_id, leg1_date LIMIT 1
), wanted AS (
    SELECT x.code_key AS x, y.code_key AS y, z.code_key AS z, f.leg1_date
    FROM first_trip f
    JOIN code_of x ON x.airport_id = f.origin_airport_id
    JOIN code_of y ON y.airport_id = f.stop_airport_id
    JOIN code_of z ON z.airport_id = f.dest_airport_id
), ids AS (
    SELECT DISTINCT cx.airport_id AS origin_airport_id, cy.airport_id AS stop_airport_id,
           cz.airport_id AS dest_airport_id, w.leg1_date
    FROM wanted w
    JOIN current cx ON cx.code_key = w.x
    JOIN current cy ON cy.code_key = w.y
    JOIN current cz ON cz.code_key = w.z
)
SELECT t.* FROM trips t
WHERE (t.origin_airport_id, t.stop_airport_id, t.dest_airport_id, t.leg1_date) IN (
    SELECT (origin_airport_id, stop_airport_id, dest_airport_id, leg1_date) FROM ids)
