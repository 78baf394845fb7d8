-- The per-route carrier ranking for the current codes of the busiest route's two airports.
WITH versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), latest AS (
    SELECT * FROM versions WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY airport_seq_id DESC) = 1
), busiest AS (
    SELECT origin_airport_id, dest_airport_id FROM flights
    GROUP BY origin_airport_id, dest_airport_id
    ORDER BY count(*) DESC, origin_airport_id, dest_airport_id LIMIT 1
), keys AS (
    SELECT upper(trim(o.airport_code)) AS origin_key, upper(trim(d.airport_code)) AS dest_key
    FROM busiest b
    JOIN latest o ON o.airport_id = b.origin_airport_id
    JOIN latest d ON d.airport_id = b.dest_airport_id
), origins AS (
    SELECT DISTINCT v.airport_id FROM versions v JOIN keys k ON upper(v.airport_code) = k.origin_key
    WHERE v.is_latest
), dests AS (
    SELECT DISTINCT v.airport_id FROM versions v JOIN keys k ON upper(v.airport_code) = k.dest_key
    WHERE v.is_latest
), stats AS (
    SELECT origin_airport_id, dest_airport_id, airline_id, count(*) AS num_flights,
           CAST(sum(arr_delay) AS BIGINT) AS delay_sum,
           CAST(sum(CAST(arr_delay AS HUGEINT) * arr_delay) AS BIGINT) AS delay_sq_sum
    FROM flights
    WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
      AND origin_airport_id IN (SELECT airport_id FROM origins)
      AND dest_airport_id IN (SELECT airport_id FROM dests)
    GROUP BY origin_airport_id, dest_airport_id, airline_id
), scored AS (
    SELECT *, delay_sum / num_flights AS mean_delay,
           delay_sum / num_flights + 2 * CASE WHEN num_flights > 1 THEN sqrt(greatest(0.0,
               (delay_sq_sum - CAST(delay_sum AS DOUBLE) * delay_sum / num_flights)
               / (num_flights - 1))) ELSE 0.0 END AS score
    FROM stats
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id
                                      ORDER BY score, airline_id) AS INTEGER) AS rank
    FROM scored
)
SELECT origin_airport_id, dest_airport_id, rank, airline_id, num_flights, mean_delay, score
FROM ranked WHERE rank <= 10
