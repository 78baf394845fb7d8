-- Each flight as its latest extract file reports it.
WITH reported AS (
    SELECT *, max(source_file) OVER flight AS latest, count(*) OVER flight AS reports
    FROM flights
    WINDOW flight AS (PARTITION BY year, month, day_of_month, airline_id, flight_number, origin_airport_id,
                      dest_airport_id, crs_dep_time)
)
SELECT DISTINCT * EXCLUDE (latest) FROM reported WHERE source_file IS NOT DISTINCT FROM latest
