-- Current airport versions with their world area name.
WITH versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), latest AS (
    SELECT * FROM versions WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY airport_seq_id DESC) = 1
), areas AS (
    SELECT code, trim(description, ' ' || chr(9)) AS world_area
    FROM (SELECT CASE WHEN regexp_full_match(trim(code, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(code, ' ' || chr(9)) AS INTEGER) END AS code, description, line_no FROM world_areas)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
)
SELECT l.airport_id, l.airport_code, l.airport_wac, a.world_area
FROM latest l LEFT JOIN areas a ON a.code = l.airport_wac
