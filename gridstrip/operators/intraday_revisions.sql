-- Values that a version added, removed or changed against the version of the
-- same operating day before it, written for DuckDB.
WITH rows AS (
    SELECT 'energy' AS family, market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, sub_cost_component, data FROM energy_curves
    UNION ALL
    SELECT family, market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, sub_cost_component, data FROM charge_curves
    UNION ALL
    SELECT 'ptc', market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, CAST(NULL AS VARCHAR), data FROM tariff_curves
),
vals AS (
    SELECT family, market, curvestart,
           {'month': month, 'a': control_area, 'b': state, 'c': load_zone, 'd': capacity_zone, 'e': utility,
            'f': strip, 'g': cost_group, 'h': cost_component, 'i': sub_cost_component} AS k,
           min(data) AS data
    FROM rows GROUP BY ALL
),
pairs AS (
    SELECT * FROM (
        SELECT family, market, curvestart,
               lag(curvestart) OVER (PARTITION BY family, market, CAST(curvestart AS DATE) ORDER BY curvestart) AS base
        FROM (SELECT DISTINCT family, market, curvestart FROM rows)
    ) WHERE base IS NOT NULL
),
fresh AS (SELECT p.*, v.k, v.data FROM pairs p JOIN vals v USING (family, market, curvestart)),
based AS (
    SELECT p.*, v.k, v.data FROM pairs p
    JOIN vals v ON v.family = p.family AND v.market = p.market AND v.curvestart = p.base
),
keys AS (SELECT family, market, curvestart, base, k FROM fresh UNION SELECT family, market, curvestart, base, k FROM based)
SELECT x.family, x.market, x.curvestart, x.base AS base_version,
       CASE WHEN b.family IS NULL THEN 'added' WHEN f.family IS NULL THEN 'removed' ELSE 'changed' END AS change,
       x.k.month, x.k.a AS control_area, x.k.b AS state, x.k.c AS load_zone, x.k.d AS capacity_zone, x.k.e AS utility,
       x.k.f AS strip, x.k.g AS cost_group, x.k.h AS cost_component, x.k.i AS sub_cost_component,
       b.data AS old, f.data AS new
FROM keys x
LEFT JOIN fresh f ON f.family = x.family AND f.market = x.market AND f.curvestart = x.curvestart
    AND f.k IS NOT DISTINCT FROM x.k
LEFT JOIN based b ON b.family = x.family AND b.market = x.market AND b.curvestart = x.curvestart
    AND b.k IS NOT DISTINCT FROM x.k
WHERE f.family IS NULL OR b.family IS NULL OR f.data IS DISTINCT FROM b.data
