-- Flights neither cancelled nor diverted.
SELECT year, month, day_of_month, day_of_week, flight_date, airline_id, tail_number, flight_number, origin_airport_id, origin_airport_seq_id, origin_city_market_id, dest_airport_id, dest_airport_seq_id, dest_city_market_id, crs_dep_time, dep_delay, crs_arr_time, arr_delay, cancelled, diverted, source_file FROM flights WHERE NOT cancelled AND NOT diverted
