-- The ten airports with most completed arrivals as report lines.
WITH airport_names AS (
    SELECT code AS airport_id,
           CASE WHEN code = 99999 AND NOT contains(description, ':') THEN 'Unknown Point'
                ELSE trim(string_split(description, ':')[2], ' ' || chr(9)) END AS airport_name
    FROM (SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM airport_codes)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
), counts AS (
    SELECT dest_airport_id AS airport_id, count(*) AS flights
    FROM flights WHERE NOT cancelled AND NOT diverted GROUP BY dest_airport_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY flights DESC, airport_id) AS INTEGER) AS rank
    FROM counts)
SELECT r.rank, r.flights || chr(9) || coalesce(n.airport_name, 'unknown (' || r.airport_id || ')') AS line
FROM ranked r LEFT JOIN airport_names n USING (airport_id)
WHERE r.rank <= 10
