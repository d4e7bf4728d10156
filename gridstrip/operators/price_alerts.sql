-- Alerts from the price moves: moves of at least $2, else each version's
-- largest percent move, written for DuckDB on top of the price_moves statement.
WITH m AS (
__PRICE_MOVES__
),
p AS (
    SELECT *, CAST(round(CASE WHEN greatest(new, old) = 0 THEN NULL
                              ELSE 100 * abs(shift) / greatest(new, old) END, 2) AS DECIMAL(10,2)) AS pct,
           abs(shift) >= 2 AS big
    FROM m
),
r AS (
    SELECT *, bool_or(big) OVER (PARTITION BY market, curvestart) AS any_big,
           row_number() OVER (PARTITION BY market, curvestart ORDER BY pct DESC NULLS LAST, location, month) AS rn
    FROM p
)
SELECT market, curvestart, month, location, load_zone, shift, pct,
       CASE WHEN shift >= 0 THEN 'increase' ELSE 'decrease' END AS direction,
       abs(shift) < 2 AS within_bounds
FROM r
WHERE big OR (NOT any_big AND rn = 1)
