-- Current carrier decode rows of the airlines that fly.
SELECT airline_id, carrier, carrier_name, start_date, stop_date
FROM carriers
WHERE airline_id IN (SELECT airline_id FROM flights)
QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY line_no DESC) = 1
