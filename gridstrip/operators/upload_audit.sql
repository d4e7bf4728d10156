-- Upload report from the file names, written for DuckDB.
WITH t AS (
    SELECT *, string_split(file_name, '_') AS tok FROM file_arrivals
),
p AS (
    SELECT *, tok[3] AS t3, substr(coalesce(tok[4], ''), 1, 6) AS t4 FROM t
)
SELECT file_id, file_name, upper(tok[1]) AS file_type, upper(tok[2]) AS market,
       CASE WHEN regexp_full_match(t3, '[0-9]{8}') THEN CAST(try_strptime(t3, '%Y%m%d') AS DATE) END AS operating_day,
       CASE WHEN regexp_full_match(t4, '[0-9]{6}') AND try_strptime(t4, '%H%M%S') IS NOT NULL
            THEN substr(t4, 1, 2) || ':' || substr(t4, 3, 2) || ':' || substr(t4, 5, 2) END AS stamp_time,
       CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END AS extension,
       contains(lower(file_name), 'cob') AS cob,
       arrived_at, user_name
FROM p
