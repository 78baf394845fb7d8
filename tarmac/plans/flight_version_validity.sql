-- Flights whose airport versions were not in force on the flight date.
WITH versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), latest AS (
    SELECT * FROM versions WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY airport_seq_id DESC) = 1
), sides AS (
    SELECT 'origin' AS side, f.flight_date, v.airport_seq_id IS NOT NULL AS found, v.start_date, v.thru_date
    FROM flights f LEFT JOIN versions v ON v.airport_seq_id = f.origin_airport_seq_id
    WHERE f.flight_date IS NOT NULL
    UNION ALL
    SELECT 'dest', f.flight_date, v.airport_seq_id IS NOT NULL, v.start_date, v.thru_date
    FROM flights f LEFT JOIN versions v ON v.airport_seq_id = f.dest_airport_seq_id
    WHERE f.flight_date IS NOT NULL
)
SELECT side, count(*) FILTER (WHERE found) AS checked,
       count(*) FILTER (WHERE found AND NOT ((start_date IS NULL OR start_date <= flight_date)
                                             AND (thru_date IS NULL OR flight_date <= thru_date))) AS invalid,
       count(*) FILTER (WHERE NOT found) AS missing
FROM sides GROUP BY side
