-- Cancelled, diverted and completed departures per origin airport.
SELECT origin_airport_id AS airport_id, count(*) AS scheduled,
       count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE diverted AND NOT cancelled) AS diverted,
       count(*) FILTER (WHERE NOT cancelled AND NOT diverted) AS completed,
       count(*) FILTER (WHERE NOT cancelled AND NOT diverted) / count(*) AS completed_share
FROM flights GROUP BY origin_airport_id
