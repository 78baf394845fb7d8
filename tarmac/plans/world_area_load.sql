-- World area code to description.
SELECT code, trim(description, ' ' || chr(9)) AS description
FROM (SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM world_areas)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
