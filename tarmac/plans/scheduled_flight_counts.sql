-- All scheduled flights from and to each airport, plus a total row.
WITH ends AS (
    SELECT origin_airport_id AS airport_id, 1 AS dep, 0 AS arr FROM flights
    UNION ALL
    SELECT dest_airport_id, 0, 1 FROM flights
)
SELECT airport_id, CAST(sum(dep) AS BIGINT) AS scheduled_departures,
       CAST(sum(arr) AS BIGINT) AS scheduled_arrivals
FROM ends GROUP BY airport_id
UNION ALL
SELECT NULL, count(*), count(*) FROM flights
