-- Every distinct series across families and markets, written for DuckDB.
SELECT DISTINCT * FROM (
    SELECT 'energy' AS family, market, control_area, state, load_zone, capacity_zone, utility, strip, cost_group,
           cost_component, sub_cost_component, 9 AS level
    FROM energy_curves
    UNION ALL
    SELECT family, market, control_area, state, load_zone, capacity_zone, utility, strip, cost_group,
           cost_component, sub_cost_component, 9 FROM charge_curves
    UNION ALL
    SELECT 'matrix', market, control_area, state, load_zone, capacity_zone, utility, strip, cost_group,
           cost_component, sub_cost_component, 9 FROM matrix_offers
    UNION ALL
    SELECT 'ptc', market, control_area, state, load_zone, capacity_zone, utility, strip, cost_group,
           cost_component, CAST(NULL AS VARCHAR), 8 FROM tariff_curves
    UNION ALL
    SELECT family, CASE WHEN family = 'lineloss' THEN 'all' ELSE control_area END, control_area, state, load_zone,
           capacity_zone, utility, strip, cost_group, cost_component, CAST(NULL AS VARCHAR), 8 FROM series_keys
)
