-- Top 10 airlines by arrival delay score in the raw extracts, named.
WITH texts AS (
    SELECT file_name, line_no, line,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
    FROM flight_csv_lines
), split AS (
    SELECT *, list_transform(
               regexp_extract_all(',' || text, '(?s),(?:[^,"]+|"(?:[^"\\]|\\.)*(?:"|\\?$))*'),
               lambda m: CASE WHEN NOT contains(m[2:], '"') THEN m[2:]
                         ELSE array_to_string(list_transform(
                             regexp_extract_all(m[2:], '(?s)"(?:[^"\\]|\\.)*(?:"|\\?$)|[^"]+'),
                             lambda s: CASE WHEN s[1:1] = '"'
                                       THEN regexp_replace(s[2:], '(?s)\\(.)|"$|\\$', '\1', 'g')
                                       ELSE s END), '') END) AS f
    FROM texts
), classified AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '[ \t\n\v\f\r]*') THEN 'blank'
        WHEN lower(f[1]) = 'year' THEN 'header'
        WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]+') THEN 'not_data'
        WHEN len(f) < 20 THEN 'short_row'
        WHEN NOT ((regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[12], '[+-]?[0-9]+') AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[13], '[+-]?[0-9]+') AND TRY_CAST(f[13] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[14], '[+-]?[0-9]+') AND TRY_CAST(f[14] AS INTEGER) IS NOT NULL)) THEN 'bad_integer'
        ELSE 'data' END AS kind
    FROM split
), parsed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS day_of_month, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS day_of_week,
           CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS flight_date,
           CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS airline_id, f[7] AS tail_number, f[8] AS flight_number,
           CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS origin_airport_id, CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS origin_airport_seq_id,
           CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS origin_city_market_id, CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS dest_airport_id,
           CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS dest_airport_seq_id, CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS dest_city_market_id,
           f[15] AS crs_dep_time,
           TRY_CAST(trunc(TRY_CAST(f[16] AS DOUBLE)) AS BIGINT) AS dep_delay,
           CASE WHEN f[17] <> '' THEN f[17] END AS crs_arr_time,
           TRY_CAST(trunc(TRY_CAST(f[18] AS DOUBLE)) AS BIGINT) AS arr_delay,
           f[19] IS DISTINCT FROM '0.00' AS cancelled, f[20] IS DISTINCT FROM '0.00' AS diverted
    FROM classified WHERE kind = 'data'
), airline_names AS (
    SELECT code AS airline_id, trim(string_split(description, ':')[1], ' ' || chr(9)) AS airline_name FROM (
        SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM airline_codes)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
), stats AS (
    SELECT airline_id, count(*) AS num_flights,
           CAST(sum(arr_delay) AS BIGINT) AS delay_sum,
           CAST(sum(CAST(arr_delay AS HUGEINT) * arr_delay) AS BIGINT) AS delay_sq_sum,
           max(arr_delay) AS max_delay
    FROM parsed
    WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
    GROUP BY airline_id
), scored AS (
    SELECT *, delay_sum / num_flights AS mean_delay,
           delay_sum / num_flights + 2 * CASE WHEN num_flights > 1 THEN sqrt(greatest(0.0,
               (delay_sq_sum - CAST(delay_sum AS DOUBLE) * delay_sum / num_flights)
               / (num_flights - 1))) ELSE 0.0 END AS score
    FROM stats
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY score, airline_id) AS INTEGER) AS rank FROM scored)
SELECT r.rank, r.airline_id, r.num_flights, r.delay_sum, r.delay_sq_sum, r.max_delay, r.mean_delay,
       r.score, coalesce(n.airline_name, '(unknown: ' || r.airline_id || ')') AS airline_name
FROM ranked r LEFT JOIN airline_names n USING (airline_id)
WHERE r.rank <= 10
