-- Stored curve rows each user may see (grants as of 2026-06-01), written for DuckDB.
-- Every stored row gets its own id, so overlapping grants do not repeat a row
-- while stored repeats stay repeated.
WITH rows AS (
    SELECT 'energy' AS family, market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, sub_cost_component, data FROM energy_curves
    UNION ALL
    SELECT family, market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, sub_cost_component, data FROM charge_curves
    UNION ALL
    SELECT 'ptc', market, curvestart, month, control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, CAST(NULL AS VARCHAR), data FROM tariff_curves
    UNION ALL
    SELECT 'matrix', market, curvestart, CAST(NULL AS DATE), control_area, state, load_zone, capacity_zone, utility,
           strip, cost_group, cost_component, sub_cost_component, data FROM matrix_offers
),
r AS (SELECT *, row_number() OVER () AS rid FROM rows),
g AS (
    SELECT g.*,
           CASE WHEN rolling_months = 0 THEN start_month ELSE DATE '2026-06-01' END AS lo,
           CASE WHEN rolling_months = 0 THEN end_month
                ELSE CAST(date_trunc('month', DATE '2026-06-01' + 30 * rolling_months) AS DATE) END AS hi
    FROM user_grants g JOIN user_accounts a ON a.user_name = g.user_name AND a.role <> 'admin' AND a.enabled
),
vis AS (
    SELECT a.user_name, r.rid FROM r JOIN user_accounts a ON a.role = 'admin'
    UNION
    SELECT g.user_name, r.rid
    FROM r JOIN g ON g.family = r.family AND g.market = r.market AND g.control_area = r.control_area
        AND g.state = r.state AND g.load_zone = r.load_zone AND g.capacity_zone = r.capacity_zone
        AND g.utility = r.utility AND g.strip = r.strip AND g.cost_group = r.cost_group
        AND g.cost_component = r.cost_component
        AND (r.family = 'ptc' OR g.sub_cost_component = r.sub_cost_component)
    WHERE r.family NOT IN ('energy', 'nonenergy', 'rec') OR r.month BETWEEN g.lo AND g.hi
)
SELECT v.user_name, r.family, r.market, r.curvestart, r.month, r.control_area, r.state, r.load_zone, r.capacity_zone,
       r.utility, r.strip, r.cost_group, r.cost_component, r.sub_cost_component, r.data
FROM vis v JOIN r ON r.rid = v.rid
