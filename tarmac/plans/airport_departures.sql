-- Completed departures per origin airport.
SELECT origin_airport_id AS airport_id, count(*) AS flights
FROM flights WHERE NOT cancelled AND NOT diverted GROUP BY origin_airport_id
