-- Non-energy charges restated in $/MWh and rounded to cents, written for DuckDB.
WITH ne AS (
    SELECT * FROM charge_curves WHERE family = 'nonenergy'
),
scalers AS (
    SELECT market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           first(data ORDER BY lower(cost_component), data) AS scaler
    FROM ne
    WHERE lower(cost_component) IN ('capacity scaling factor', 'capacity scaler') AND data IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT n.*, coalesce(s.scaler, 1) AS scaler,
           24 * day(last_day(n.month)) AS h, lower(n.cost_component) AS lc
    FROM ne n
    LEFT JOIN scalers s ON s.market = n.market AND s.curvestart = n.curvestart AND s.month = n.month
        AND s.control_area = n.control_area AND s.state = n.state AND s.load_zone = n.load_zone
        AND s.capacity_zone = n.capacity_zone AND s.utility = n.utility
    WHERE NOT coalesce(lower(n.cost_component) IN ('capacity scaling factor', 'capacity scaler'), false)
      AND NOT coalesce(lower(n.cost_component) LIKE '%on%peak%', false)
      AND NOT coalesce(lower(n.cost_component) LIKE '%off%peak%', false)
),
q AS (
    SELECT *, CAST(data * 10000000000 AS HUGEINT) AS a, CAST(scaler * 10000000000 AS HUGEINT) AS sc,
           CAST(10000000000 AS HUGEINT) AS e10
    FROM kept
),
f AS (
    -- Each value as an exact fraction num / den of integers.
    SELECT *,
           CASE WHEN coalesce(lower(trim(strip)) <> '7x24', true) THEN a
                WHEN lc LIKE 'reactive supply value%' OR lc LIKE 'teac%' OR lc LIKE 'nits rate%' OR lc LIKE 'arr credit%'
                  OR lc LIKE 'ros%' OR lc LIKE 'lhv%' OR lc LIKE 'nyc%' THEN a * 1000
                WHEN lc LIKE 'capacity price%' THEN a * 1000
                WHEN lc LIKE 'black start charge%' OR lc LIKE 'nits schedule 9%' OR lc LIKE 'arrs%' THEN a
                WHEN lc LIKE 'capacity charge%' OR lc = 'capacity' THEN a * sc * 1000
                ELSE a END AS num,
           CASE WHEN coalesce(lower(trim(strip)) <> '7x24', true) THEN e10
                WHEN lc LIKE 'reactive supply value%' OR lc LIKE 'teac%' OR lc LIKE 'nits rate%' OR lc LIKE 'arr credit%'
                  OR lc LIKE 'ros%' OR lc LIKE 'lhv%' OR lc LIKE 'nyc%' THEN e10 * h
                WHEN lc LIKE 'capacity price%' THEN e10 * 24
                WHEN lc LIKE 'black start charge%' OR lc LIKE 'nits schedule 9%' OR lc LIKE 'arrs%' THEN e10 * h
                WHEN lc LIKE 'capacity charge%' OR lc = 'capacity' THEN e10 * e10 * h
                ELSE e10 END AS den
    FROM q
)
SELECT market, curvestart, month, control_area, state, load_zone, capacity_zone, utility, strip, cost_group,
       cost_component, sub_cost_component,
       CAST(CAST(sign(num) * ((2 * abs(num) * 100 + den) // (2 * den)) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS data
FROM f
