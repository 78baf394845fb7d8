-- Rows 1001 to 1050 of the flight table in its stable sort order.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY flight_date NULLS FIRST, origin_airport_id NULLS FIRST,
        dest_airport_id NULLS FIRST, airline_id NULLS FIRST, flight_number NULLS FIRST,
        crs_dep_time NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day_of_month NULLS FIRST,
        day_of_week NULLS FIRST, tail_number NULLS FIRST, origin_airport_seq_id NULLS FIRST,
        origin_city_market_id NULLS FIRST, dest_airport_seq_id NULLS FIRST,
        dest_city_market_id NULLS FIRST, dep_delay NULLS FIRST, crs_arr_time NULLS FIRST,
        arr_delay NULLS FIRST, cancelled NULLS FIRST, diverted NULLS FIRST,
        source_file NULLS FIRST) AS position,
        year, month, day_of_month, day_of_week, flight_date, airline_id, tail_number, flight_number, origin_airport_id, origin_airport_seq_id, origin_city_market_id, dest_airport_id, dest_airport_seq_id, dest_city_market_id, crs_dep_time, dep_delay, crs_arr_time, arr_delay, cancelled, diverted, source_file
    FROM flights)
WHERE position BETWEEN 1001 AND 1050
