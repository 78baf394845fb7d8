-- Unique carrier code to description.
SELECT code, trim(description, ' ' || chr(9)) AS description
FROM (SELECT trim(code, ' ' || chr(9)) AS code, description, line_no FROM unique_carrier_codes)
WHERE code <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
