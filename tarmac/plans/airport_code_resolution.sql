-- Every flight with the current codes of its two airports.
WITH versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), latest AS (
    SELECT * FROM versions WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY airport_seq_id DESC) = 1
)
SELECT f.*, o.airport_code AS origin_code, d.airport_code AS dest_code
FROM (SELECT year, month, day_of_month, day_of_week, flight_date, airline_id, tail_number, flight_number, origin_airport_id, origin_airport_seq_id, origin_city_market_id, dest_airport_id, dest_airport_seq_id, dest_city_market_id, crs_dep_time, dep_delay, crs_arr_time, arr_delay, cancelled, diverted, source_file FROM flights) f
LEFT JOIN latest o ON o.airport_id = f.origin_airport_id
LEFT JOIN latest d ON d.airport_id = f.dest_airport_id
