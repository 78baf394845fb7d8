-- Each airline's share of the completed flights on every directed route.
WITH counts AS (
    SELECT origin_airport_id, dest_airport_id, airline_id, count(*) AS flights
    FROM flights WHERE NOT cancelled AND NOT diverted
    GROUP BY origin_airport_id, dest_airport_id, airline_id
)
SELECT origin_airport_id, dest_airport_id, airline_id, flights,
       flights / sum(flights) OVER (PARTITION BY origin_airport_id, dest_airport_id) AS share,
       CAST(row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id
                               ORDER BY flights DESC, airline_id) AS INTEGER) AS rank
FROM counts
