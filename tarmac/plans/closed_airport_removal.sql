-- Airport versions left after removing airports closed in their latest version.
WITH versions AS (
    SELECT * FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), latest AS (
    SELECT * FROM versions WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY airport_seq_id DESC) = 1
)
SELECT airport_seq_id, airport_id, airport_code, is_latest, is_closed
FROM versions
WHERE airport_id NOT IN (SELECT airport_id FROM latest WHERE is_closed)
