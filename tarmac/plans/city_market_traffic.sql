-- Completed flights to or from each city market.
WITH ends AS (
    SELECT origin_city_market_id AS city_market_id, origin_airport_id AS airport_id, 1 AS dep, 0 AS arr
    FROM flights WHERE NOT cancelled AND NOT diverted
    UNION ALL
    SELECT dest_city_market_id, dest_airport_id, 0, 1 FROM flights WHERE NOT cancelled AND NOT diverted
)
SELECT city_market_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       count(*) AS flights, count(DISTINCT airport_id) AS airports
FROM ends GROUP BY city_market_id
