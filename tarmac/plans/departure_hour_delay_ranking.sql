-- Scheduled departure hours ranked by departure delay score.
WITH hours AS (
    SELECT *, CAST(floor(TRY_CAST(crs_dep_time AS INTEGER) / 100) % 24 AS INTEGER) AS hour
    FROM flights
    WHERE NOT cancelled AND NOT diverted AND dep_delay IS NOT NULL
), stats AS (
    SELECT hour, count(*) AS num_flights,
           CAST(sum(dep_delay) AS BIGINT) AS delay_sum,
           CAST(sum(CAST(dep_delay AS HUGEINT) * dep_delay) AS BIGINT) AS delay_sq_sum,
           max(dep_delay) AS max_delay,
           avg(CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
    FROM hours WHERE hour IS NOT NULL GROUP BY hour
), scored AS (
    SELECT *, delay_sum / num_flights AS mean_delay,
           delay_sum / num_flights + 2 * CASE WHEN num_flights > 1 THEN sqrt(greatest(0.0,
               (delay_sq_sum - CAST(delay_sum AS DOUBLE) * delay_sum / num_flights)
               / (num_flights - 1))) ELSE 0.0 END AS score
    FROM stats
)
SELECT hour, CAST(row_number() OVER (ORDER BY score, hour) AS INTEGER) AS rank,
       num_flights, delay_sum, delay_sq_sum, max_delay, mean_delay, score, late_share
FROM scored
