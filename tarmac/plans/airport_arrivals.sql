-- Completed arrivals per destination airport.
SELECT dest_airport_id AS airport_id, count(*) AS flights
FROM flights WHERE NOT cancelled AND NOT diverted GROUP BY dest_airport_id
