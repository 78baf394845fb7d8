-- The per-airport carrier ranking for the code of the busiest origin airport.
WITH versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), latest AS (
    SELECT * FROM versions WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY airport_seq_id DESC) = 1
), busiest AS (
    SELECT origin_airport_id AS airport_id FROM flights
    WHERE NOT cancelled AND NOT diverted
    GROUP BY origin_airport_id ORDER BY count(*) DESC, origin_airport_id LIMIT 1
), wanted AS (
    SELECT upper(trim(l.airport_code)) AS code_key FROM busiest b JOIN latest l USING (airport_id)
), matches AS (
    SELECT DISTINCT v.airport_id AS origin_airport_id, v.airport_code
    FROM versions v JOIN wanted w ON upper(v.airport_code) = w.code_key
    WHERE v.is_latest
), stats AS (
    SELECT origin_airport_id, airline_id, count(*) AS num_flights,
           CAST(sum(dep_delay) AS BIGINT) AS delay_sum,
           CAST(sum(CAST(dep_delay AS HUGEINT) * dep_delay) AS BIGINT) AS delay_sq_sum
    FROM flights
    WHERE NOT cancelled AND NOT diverted AND dep_delay IS NOT NULL
      AND origin_airport_id IN (SELECT origin_airport_id FROM matches)
    GROUP BY origin_airport_id, airline_id
), scored AS (
    SELECT *, delay_sum / num_flights AS mean_delay,
           delay_sum / num_flights + 2 * CASE WHEN num_flights > 1 THEN sqrt(greatest(0.0,
               (delay_sq_sum - CAST(delay_sum AS DOUBLE) * delay_sum / num_flights)
               / (num_flights - 1))) ELSE 0.0 END AS score
    FROM stats
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY origin_airport_id ORDER BY score, airline_id)
                   AS INTEGER) AS rank
    FROM scored
)
SELECT m.airport_code, r.origin_airport_id, r.rank, r.airline_id, r.num_flights, r.mean_delay, r.score
FROM ranked r JOIN matches m USING (origin_airport_id)
WHERE r.rank <= 10
