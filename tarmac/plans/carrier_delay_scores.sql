-- Arrival delay mean, deviation and score per airline.
WITH stats AS (
    SELECT airline_id, count(*) AS num_flights,
           CAST(sum(arr_delay) AS BIGINT) AS delay_sum,
           CAST(sum(CAST(arr_delay AS HUGEINT) * arr_delay) AS BIGINT) AS delay_sq_sum,
           max(arr_delay) AS max_delay
    FROM flights
    WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
    GROUP BY airline_id
), scored AS (
    SELECT *, delay_sum / num_flights AS mean_delay,
           CASE WHEN num_flights > 1 THEN sqrt(greatest(0.0,
               (delay_sq_sum - CAST(delay_sum AS DOUBLE) * delay_sum / num_flights)
               / (num_flights - 1))) ELSE 0.0 END AS sd_delay
    FROM stats
), ranked_input AS (
    SELECT *, mean_delay + 2 * sd_delay AS score FROM scored
)
SELECT airline_id, num_flights, delay_sum, delay_sq_sum, max_delay, mean_delay, score, sd_delay
FROM ranked_input
