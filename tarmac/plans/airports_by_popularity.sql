-- Every destination ranked by completed arrivals.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dest_airport_id) AS INTEGER) AS rank,
       dest_airport_id AS airport_id, count(*) AS flights
FROM flights WHERE NOT cancelled AND NOT diverted GROUP BY dest_airport_id
