-- Five reference points of the sorted state mean headrooms, written for DuckDB
-- on top of the headroom_by_state statement.
WITH s AS (
__HEADROOM_BY_STATE__
),
r AS (
    SELECT state, mean_headroom,
           row_number() OVER (ORDER BY mean_headroom, state NULLS FIRST) - 1 AS position,
           count(*) OVER () AS n
    FROM s WHERE level = 'state'
),
p AS (
    SELECT DISTINCT n, n // 2 AS m FROM r
),
pts AS (
    SELECT 'min' AS point, 0 AS target, n FROM p
    UNION ALL SELECT 'mid_low', m - 1, n FROM p
    UNION ALL SELECT 'mid', m, n FROM p
    UNION ALL SELECT 'mid_high', m + 1, n FROM p
    UNION ALL SELECT 'max', n - 1, n FROM p
)
SELECT pts.point, CAST(greatest(0, least(pts.n - 1, pts.target)) AS INTEGER) AS position, r.state, r.mean_headroom
FROM pts JOIN r ON r.position = greatest(0, least(pts.n - 1, pts.target))
