-- Round-the-clock (7x24) energy price per version, delivery month and series,
-- written for DuckDB over the stored energy_curves table.  Hours come from a
-- generated day calendar; the half-up rounding to cents is done in exact
-- integer arithmetic.
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM range(DATE '1990-01-01', DATE '2101-01-01', INTERVAL 1 DAY) AS t(d)
),
hours AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS m,
           24 * count(*) AS h_all,
           16 * count(*) FILTER (WHERE isodow(day) <= 5) AS h_5x16,
           16 * count(*) FILTER (WHERE isodow(day) > 5) AS h_2x16,
           8 * count(*) AS h_7x8
    FROM days
    GROUP BY 1
),
blocks AS (
    SELECT market, curvestart, cob, month, control_area, state, load_zone, capacity_zone, utility,
           cost_group, cost_component, sub_cost_component,
           lower(trim(strip)) AS skey, min(data) AS v
    FROM energy_curves
    WHERE lower(trim(strip)) IS DISTINCT FROM '7x24'
    GROUP BY ALL
    HAVING min(data) IS NOT NULL
),
weighted AS (
    SELECT b.market, b.curvestart, b.cob, b.month, b.control_area, b.state, b.load_zone, b.capacity_zone,
           b.utility, b.cost_group, b.cost_component, b.sub_cost_component,
           CAST(sum(b.v * CASE b.skey WHEN '5x16' THEN h.h_5x16 WHEN '2x16' THEN h.h_2x16 ELSE h.h_7x8 END)
                * 10000000000 AS HUGEINT) AS n,
           max(h.h_all) AS h_all,
           count(*) AS blocks
    FROM blocks b
    JOIN hours h ON h.m = CAST(date_trunc('month', b.month) AS DATE)
    GROUP BY b.market, b.curvestart, b.cob, b.month, b.control_area, b.state, b.load_zone, b.capacity_zone,
             b.utility, b.cost_group, b.cost_component, b.sub_cost_component
)
SELECT market, curvestart, cob, month, control_area, state, load_zone, capacity_zone, utility,
       '7x24' AS strip, cost_group, cost_component, sub_cost_component,
       CAST(CAST(sign(n) * ((2 * abs(n) * 100 + CAST(h_all AS HUGEINT) * 10000000000)
                            // (2 * CAST(h_all AS HUGEINT) * 10000000000)) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS data,
       CAST(blocks AS INTEGER) AS blocks
FROM weighted
