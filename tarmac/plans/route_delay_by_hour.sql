-- Arrival delay statistics per route and scheduled departure hour, hours ranked within each route.
WITH hours AS (
    SELECT *, CAST(floor(TRY_CAST(crs_dep_time AS INTEGER) / 100) % 24 AS INTEGER) AS hour
    FROM flights
    WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
), stats AS (
    SELECT origin_airport_id, dest_airport_id, hour, count(*) AS num_flights,
           CAST(sum(arr_delay) AS BIGINT) AS delay_sum,
           CAST(sum(CAST(arr_delay AS HUGEINT) * arr_delay) AS BIGINT) AS delay_sq_sum,
           max(arr_delay) AS max_delay
    FROM hours WHERE hour IS NOT NULL
    GROUP BY origin_airport_id, dest_airport_id, hour
), scored AS (
    SELECT *, delay_sum / num_flights AS mean_delay,
           delay_sum / num_flights + 2 * CASE WHEN num_flights > 1 THEN sqrt(greatest(0.0,
               (delay_sq_sum - CAST(delay_sum AS DOUBLE) * delay_sum / num_flights)
               / (num_flights - 1))) ELSE 0.0 END AS score
    FROM stats
)
SELECT origin_airport_id, dest_airport_id, hour,
       CAST(row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id
                               ORDER BY score, hour) AS INTEGER) AS rank,
       num_flights, delay_sum, delay_sq_sum, max_delay, mean_delay, score
FROM scored
