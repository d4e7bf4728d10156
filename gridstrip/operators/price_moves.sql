-- 5x16 price moves at watched nodes against the last version of the latest
-- earlier operating day, written for DuckDB.
WITH pts AS (
    SELECT market, curvestart, month, control_area, state, load_zone, capacity_zone, utility, strip, cost_group,
           cost_component, sub_cost_component, min(data) AS data
    FROM energy_curves
    WHERE lower(trim(strip)) = '5x16' AND data IS NOT NULL
      AND ((market = 'ERCOT' AND load_zone IN ('NORTH ZONE'))
        OR (market = 'NYISO' AND load_zone IN ('ZONE A', 'ZONE G', 'ZONE J'))
        OR (market = 'PJM' AND load_zone IN ('AD HUB', 'WEST HUB', 'EAST HUB', 'NI HUB'))
        OR (market = 'ISONE' AND load_zone IN ('MASS HUB')))
    GROUP BY ALL
),
days AS (
    SELECT market, CAST(curvestart AS DATE) AS day, max(curvestart) AS last FROM energy_curves GROUP BY 1, 2
),
bases AS (
    SELECT market, day, lag(last) OVER (PARTITION BY market ORDER BY day) AS base_version FROM days
),
versions AS (
    SELECT DISTINCT e.market, e.curvestart, b.base_version
    FROM energy_curves e JOIN bases b ON b.market = e.market AND b.day = CAST(e.curvestart AS DATE)
    WHERE b.base_version IS NOT NULL
)
SELECT n.market, n.curvestart, v.base_version, n.month, n.control_area, n.state, n.load_zone, n.capacity_zone,
       n.utility, n.strip, n.cost_group, n.cost_component, n.sub_cost_component,
       n.control_area || ', ' || n.load_zone || ' (' || n.strip || ')' AS location,
       n.data AS new, o.data AS old, CAST(n.data - o.data AS DECIMAL(21,10)) AS shift
FROM pts n
JOIN versions v ON v.market = n.market AND v.curvestart = n.curvestart
JOIN pts o ON o.market = n.market AND o.curvestart = v.base_version AND o.month = n.month
          AND o.control_area = n.control_area AND o.state = n.state AND o.load_zone = n.load_zone
          AND o.capacity_zone = n.capacity_zone AND o.utility = n.utility AND o.strip = n.strip
          AND o.cost_group = n.cost_group AND o.cost_component = n.cost_component
          AND o.sub_cost_component = n.sub_cost_component
