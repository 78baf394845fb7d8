-- Flights referring to airlines, airports or versions missing from the masters.
WITH checks AS (
    SELECT 'airline' AS "check", airline_id AS v,
           airline_id NOT IN (SELECT airline_id FROM carriers) AS bad FROM flights
    UNION ALL SELECT 'origin_airport', origin_airport_id,
           origin_airport_id NOT IN (SELECT airport_id FROM airports) FROM flights
    UNION ALL SELECT 'dest_airport', dest_airport_id,
           dest_airport_id NOT IN (SELECT airport_id FROM airports) FROM flights
    UNION ALL SELECT 'origin_version', origin_airport_seq_id,
           origin_airport_seq_id NOT IN (SELECT airport_seq_id FROM airports) FROM flights
    UNION ALL SELECT 'dest_version', dest_airport_seq_id,
           dest_airport_seq_id NOT IN (SELECT airport_seq_id FROM airports) FROM flights
)
SELECT "check", count(*) FILTER (WHERE bad) AS bad_rows, count(DISTINCT v) FILTER (WHERE bad) AS bad_values
FROM checks GROUP BY "check"
UNION ALL
SELECT c, 0, 0 FROM (VALUES ('airline'), ('origin_airport'), ('dest_airport'), ('origin_version'),
                            ('dest_version')) t(c)
WHERE NOT EXISTS (SELECT 1 FROM flights)
