-- The ten newest uploads, numbered oldest first, written for DuckDB.
WITH t AS (
    SELECT * FROM file_arrivals ORDER BY arrived_at DESC, file_id DESC LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_id) AS INTEGER) AS position,
       file_id, file_name, user_name, arrived_at
FROM t
