-- Five rankings by three metrics each.
WITH done AS (
    SELECT * FROM flights WHERE NOT cancelled AND NOT diverted
), items AS (
    SELECT 'carriers' AS ranking, NULL AS origin, NULL AS dest, airline_id AS item_id, arr_delay AS d FROM done
    UNION ALL SELECT 'weekdays', NULL, NULL, day_of_week, arr_delay FROM done
    UNION ALL SELECT 'origin_carriers', origin_airport_id, NULL, airline_id, dep_delay FROM done
    UNION ALL SELECT 'origin_destinations', origin_airport_id, NULL, dest_airport_id, dep_delay FROM done
    UNION ALL SELECT 'route_carriers', origin_airport_id, dest_airport_id, airline_id, arr_delay FROM done
), measures AS (
    SELECT ranking, origin, dest, item_id, count(*) AS num_flights, sum(d) / count(*) AS mean,
           round(quantile_cont(d, 0.95), 2) AS p95, count(*) FILTER (d >= 15) / count(*) AS late_share
    FROM items WHERE d IS NOT NULL GROUP BY ALL
), metrics AS (
    SELECT ranking, 'mean' AS metric, origin, dest, item_id, num_flights, CAST(mean AS DOUBLE) AS value FROM measures
    UNION ALL SELECT ranking, 'p95', origin, dest, item_id, num_flights, p95 FROM measures
    UNION ALL SELECT ranking, 'late_share', origin, dest, item_id, num_flights, late_share FROM measures
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ranking, metric, origin, dest ORDER BY value, item_id) AS rank FROM metrics
)
SELECT ranking, metric, CAST(origin AS INTEGER) AS origin_airport_id, CAST(dest AS INTEGER) AS dest_airport_id,
       CAST(rank AS INTEGER) AS rank, item_id, num_flights, value
FROM ranked WHERE rank <= 10 OR ranking = 'weekdays'
