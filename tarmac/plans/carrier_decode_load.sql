-- One carrier decode row per airline, the last line winning.
SELECT airline_id, carrier, carrier_entity, carrier_name, unique_carrier_code, unique_carrier_entity,
       unique_carrier_name, wac, carrier_group, carrier_group_new, region, start_date, stop_date
FROM carriers
QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY line_no DESC) = 1
