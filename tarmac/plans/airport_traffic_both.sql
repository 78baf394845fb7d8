-- Completed flights to or from each airport.
WITH ends AS (
    SELECT origin_airport_id AS airport_id, 1 AS dep, 0 AS arr FROM flights WHERE NOT cancelled AND NOT diverted
    UNION ALL
    SELECT dest_airport_id, 0, 1 FROM flights WHERE NOT cancelled AND NOT diverted
), traffic AS (
    SELECT airport_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
           count(*) AS flights
    FROM ends GROUP BY airport_id
)
SELECT airport_id, departures, arrivals, flights FROM traffic
