-- Runs of months without a block price in current energy versions, written for
-- DuckDB: every expected (version, series, block, month) is listed and looked up.
WITH e AS (
    SELECT market, curvestart, CAST(date_trunc('month', month) AS DATE) AS month, lower(trim(strip)) AS block, data,
           {'a': trim(control_area), 'b': trim(state), 'c': trim(load_zone), 'd': trim(capacity_zone), 'e': trim(utility),
            'f': trim(cost_group), 'g': trim(cost_component), 'h': trim(sub_cost_component)} AS s
    FROM energy_curves
),
versions AS (
    SELECT market, curvestart, lag(curvestart) OVER (PARTITION BY market ORDER BY curvestart) AS before
    FROM (SELECT market, max(curvestart) AS curvestart FROM energy_curves GROUP BY market, CAST(curvestart AS DATE))
),
had AS (SELECT DISTINCT market, curvestart, s FROM e),
series AS (
    SELECT market, curvestart, s, bool_and(dropped) AS dropped FROM (
        SELECT v.market, v.curvestart, h.s, false AS dropped FROM versions v JOIN had h USING (market, curvestart)
        UNION ALL
        SELECT v.market, v.curvestart, h.s, true FROM versions v
        JOIN had h ON h.market = v.market AND h.curvestart = v.before
    ) GROUP BY ALL
),
expected AS (
    SELECT x.*, b.block, i.i,
           CAST(date_trunc('month', x.curvestart) + to_months(CAST(i.i + 1 AS INTEGER)) AS DATE) AS month
    FROM series x, (VALUES ('5x16'), ('2x16'), ('7x8')) b(block), range(61) i(i)
),
missing AS (
    SELECT x.* FROM expected x ANTI JOIN (SELECT * FROM e WHERE data IS NOT NULL) e
    ON e.market = x.market AND e.curvestart = x.curvestart AND e.s IS NOT DISTINCT FROM x.s AND e.block = x.block AND e.month = x.month
),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY market, curvestart, s, block ORDER BY i) AS run FROM missing)
SELECT market, curvestart, s.a AS control_area, s.b AS state, s.c AS load_zone, s.d AS capacity_zone, s.e AS utility,
       s.f AS cost_group, s.g AS cost_component, s.h AS sub_cost_component, block,
       min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months, dropped
FROM runs GROUP BY market, curvestart, s, block, run, dropped
