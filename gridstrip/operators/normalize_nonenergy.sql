-- Hour-weighted 7x24 non-energy charges from block, weekday/weekend and
-- on/off-peak splits, written for DuckDB; exact half-up cents.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '1990-01-01', DATE '2101-01-01', INTERVAL 1 DAY) AS t(d)
),
hours AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS m,
           24 * count(*) AS h_all,
           16 * count(*) FILTER (WHERE isodow(day) <= 5) AS h_5x16,
           16 * count(*) FILTER (WHERE isodow(day) > 5) AS h_2x16,
           8 * count(*) AS h_7x8,
           24 * count(*) FILTER (WHERE isodow(day) <= 5) AS h_wd,
           24 * count(*) FILTER (WHERE isodow(day) > 5) AS h_we,
           16 * count(*) AS h_on
    FROM days GROUP BY 1
),
ne AS (
    SELECT DISTINCT market, curvestart, month, control_area, state, load_zone, capacity_zone, utility, strip,
           cost_group, cost_component, sub_cost_component, data
    FROM charge_curves WHERE family = 'nonenergy'
),
w AS (
    SELECT n.*, lower(trim(n.strip)) AS sk, lower(n.cost_component) AS lc, h.*
    FROM ne n JOIN hours h ON h.m = CAST(date_trunc('month', n.month) AS DATE)
),
x AS (
    SELECT *,
           CASE WHEN sk = '2x16' THEN h_2x16 WHEN sk = '5x16' THEN h_5x16 WHEN sk = '7x8' THEN h_7x8
                WHEN sk = 'we' THEN h_we WHEN sk = 'wd' THEN h_wd
                WHEN lc LIKE '%off%peak%' THEN h_7x8 WHEN lc LIKE '%on%peak%' THEN h_on END AS weight,
           CASE WHEN sk IN ('2x16', '5x16', '7x8') THEN 'wdph' WHEN sk IN ('wd', 'we') THEN 'wd' ELSE 'ph' END AS category
    FROM w
    WHERE coalesce(sk <> '7x24', true) OR coalesce(lc LIKE '%on%peak%', false) OR coalesce(lc LIKE '%off%peak%', false)
),
g AS (
    SELECT market, curvestart, month, control_area, state, load_zone, capacity_zone, utility, cost_group,
           regexp_replace(lower(cost_component), 'on-peak|onpeak|on peak|off-peak|offpeak|off peak', '', 'g') AS cost_component,
           regexp_replace(lower(sub_cost_component), 'on-peak|onpeak|on peak|off-peak|offpeak|off peak', '', 'g') AS sub_cost_component,
           category,
           CAST(sum(data * weight) * 10000000000 AS HUGEINT) AS n,
           max(h_all) AS h_all
    FROM x WHERE weight IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12
)
SELECT market, curvestart, month, control_area, state, load_zone, capacity_zone, utility, '7x24' AS strip, cost_group,
       cost_component, sub_cost_component, category,
       CAST(CAST(sign(n) * ((2 * abs(n) * 100 + CAST(h_all AS HUGEINT) * 10000000000)
                            // (2 * CAST(h_all AS HUGEINT) * 10000000000)) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS data
FROM g
