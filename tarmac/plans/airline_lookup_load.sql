-- Airline id to name and abbreviation.
SELECT code, trim(string_split(description, ':')[1], ' ' || chr(9)) AS name, trim(string_split(description, ':')[2], ' ' || chr(9)) AS abbreviation
FROM (SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM airline_codes)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
