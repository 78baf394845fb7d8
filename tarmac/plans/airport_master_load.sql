-- One airport row per version, the last line winning.
SELECT airport_seq_id, airport_id, airport_code, airport_name, airport_city_name, airport_wac,
       country_name, country_iso, state_name, state_code, state_fips, city_market_id,
       city_market_name, city_name_full, city_market_wac, start_date, thru_date, is_closed, is_latest
FROM airports
QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
