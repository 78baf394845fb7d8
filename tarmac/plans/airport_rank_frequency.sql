-- Airports ranked by traffic with share and cumulative share.
WITH ends AS (
    SELECT origin_airport_id AS airport_id, 1 AS dep, 0 AS arr FROM flights WHERE NOT cancelled AND NOT diverted
    UNION ALL
    SELECT dest_airport_id, 0, 1 FROM flights WHERE NOT cancelled AND NOT diverted
), traffic AS (
    SELECT airport_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
           count(*) AS flights
    FROM ends GROUP BY airport_id
), ranked AS (
    SELECT airport_id, flights AS traffic,
           CAST(row_number() OVER (ORDER BY flights DESC, airport_id) AS INTEGER) AS rank
    FROM traffic)
SELECT airport_id, traffic, rank, traffic / sum(traffic) OVER () AS share,
       sum(traffic) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(traffic) OVER () AS cumulative_share
FROM ranked
