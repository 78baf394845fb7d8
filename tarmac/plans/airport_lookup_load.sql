-- Airport id to name and location.
SELECT code,
       CASE WHEN code = 99999 AND NOT contains(description, ':') THEN 'Unknown Point'
            ELSE trim(string_split(description, ':')[2], ' ' || chr(9)) END AS name,
       CASE WHEN code = 99999 AND NOT contains(description, ':') THEN NULL
            ELSE trim(string_split(description, ':')[1], ' ' || chr(9)) END AS location
FROM (SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM airport_codes)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
