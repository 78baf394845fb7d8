-- Values that differ between two successive extract files that report the same flight.
WITH reported AS (
    SELECT year, month, day_of_month, airline_id, flight_number, origin_airport_id, dest_airport_id, crs_dep_time,
        source_file, unnest([
        {'name': 'day_of_week', 'value': day_of_week::VARCHAR},
        {'name': 'flight_date', 'value': flight_date::VARCHAR},
        {'name': 'tail_number', 'value': tail_number::VARCHAR},
        {'name': 'origin_airport_seq_id', 'value': origin_airport_seq_id::VARCHAR},
        {'name': 'origin_city_market_id', 'value': origin_city_market_id::VARCHAR},
        {'name': 'dest_airport_seq_id', 'value': dest_airport_seq_id::VARCHAR},
        {'name': 'dest_city_market_id', 'value': dest_city_market_id::VARCHAR},
        {'name': 'dep_delay', 'value': dep_delay::VARCHAR},
        {'name': 'crs_arr_time', 'value': crs_arr_time::VARCHAR},
        {'name': 'arr_delay', 'value': arr_delay::VARCHAR},
        {'name': 'cancelled', 'value': cancelled::VARCHAR},
        {'name': 'diverted', 'value': diverted::VARCHAR}]) AS item
    FROM flights
), sets AS (
    SELECT * EXCLUDE (item), item.name AS column_name,
        coalesce(list_sort(list(DISTINCT item.value) FILTER (item.value IS NOT NULL)), []) AS new_values
    FROM reported GROUP BY ALL
), successive AS (
    SELECT *, lag(source_file) OVER earlier AS previous_file, lag(new_values) OVER earlier AS old_values
    FROM sets
    WINDOW earlier AS (PARTITION BY year, month, day_of_month, airline_id, flight_number, origin_airport_id, dest_airport_id, crs_dep_time,
                       column_name ORDER BY source_file NULLS FIRST)
)
SELECT year, month, day_of_month, airline_id, flight_number, origin_airport_id, dest_airport_id, crs_dep_time,
    source_file, column_name, previous_file, old_values, new_values
FROM successive WHERE old_values <> new_values
