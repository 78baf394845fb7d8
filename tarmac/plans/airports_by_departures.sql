-- Origin airports ordered by completed departures.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin_airport_id) AS INTEGER) AS rank,
       origin_airport_id AS airport_id, count(*) AS flights
FROM flights WHERE NOT cancelled AND NOT diverted GROUP BY origin_airport_id
