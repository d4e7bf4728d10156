-- Stored rows of every current energy version plus their derived 7x24 rows,
-- written for DuckDB on top of the around_the_clock statement.
WITH cur AS (
    SELECT market, max(curvestart) AS curvestart FROM energy_curves GROUP BY market, CAST(curvestart AS DATE)
),
energy_current AS (
    SELECT e.* FROM energy_curves e JOIN cur USING (market, curvestart)
),
atc AS (
__AROUND_THE_CLOCK__
)
SELECT 'energy' AS family, 'Distributed' AS origin, market, curvestart, cob, month, control_area, state, load_zone,
       capacity_zone, utility, strip, cost_group, cost_component, sub_cost_component, data
FROM energy_current
UNION ALL
SELECT 'energy', 'Normalized', a.market, a.curvestart, cob, month, control_area, state, load_zone, capacity_zone,
       utility, strip, cost_group, cost_component, sub_cost_component, CAST(data AS DECIMAL(20,10))
FROM atc a JOIN cur USING (market, curvestart)
