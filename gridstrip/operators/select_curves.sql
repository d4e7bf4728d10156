-- The main curve read with the download page's filters (all markets, strips
-- 5x16 and 7x8, deliveries Aug 2026 - Jul 2027, operating days in June 2026,
-- COB only, current versions), written for DuckDB.
WITH cur AS (
    SELECT market, max(curvestart) AS curvestart
    FROM energy_curves
    WHERE CAST(curvestart AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    GROUP BY market, CAST(curvestart AS DATE)
)
SELECT e.market, e.curvestart, TIMESTAMP '9999-12-31 23:59:59' AS curveend, CAST(e.curvestart AS DATE) AS operating_day,
       e.cob, e.month, e.control_area, e.state, e.load_zone, e.capacity_zone, e.utility, e.strip, e.cost_group,
       e.cost_component, e.sub_cost_component, e.data
FROM energy_curves e
JOIN cur c ON c.market = e.market AND c.curvestart = e.curvestart
WHERE e.market IN ('ERCOT', 'ISONE', 'MISO', 'NYISO', 'PJM')
  AND lower(trim(e.strip)) IN ('5x16', '7x8')
  AND e.month BETWEEN DATE '2026-08-01' AND DATE '2027-07-01'
  AND e.cob
