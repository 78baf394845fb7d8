-- The ten best airlines by arrival score as report lines.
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
), airline_names AS (
    SELECT code AS airline_id, trim(string_split(description, ':')[1], ' ' || chr(9)) AS airline_name FROM (
        SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM airline_codes)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY score, airline_id) AS INTEGER) AS rank
    FROM ranked_input)
SELECT r.rank, printf('(%7.3f) %s', round(r.score, 3),
                      coalesce(n.airline_name, '(unknown: ' || r.airline_id || ')')) AS line
FROM ranked r LEFT JOIN airline_names n USING (airline_id)
WHERE r.rank <= 10
