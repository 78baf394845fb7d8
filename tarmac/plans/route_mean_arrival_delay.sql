-- Mean arrival delay per directed route.
SELECT origin_airport_id, dest_airport_id, count(*) AS num_flights, avg(arr_delay) AS mean_delay
FROM flights WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
GROUP BY origin_airport_id, dest_airport_id
