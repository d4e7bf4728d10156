-- Hourly and factor rows of the latest versions per user (grants as of
-- 2026-06-01), written for DuckDB: every row is looked up in every grant.
WITH facts AS (
    SELECT family, market, curvestart, series_id, delivery_date, CAST(NULL AS INTEGER) AS month_of_year, he, data, true AS dated
    FROM hourly_curves
    UNION ALL
    SELECT family, market, curvestart, series_id, CAST(NULL AS DATE), month_of_year, he, data, false FROM factor_curves
),
latest AS (SELECT family, market, max(curvestart) AS curvestart FROM facts GROUP BY ALL),
r AS (
    SELECT row_number() OVER () AS rid, f.*, k.control_area, k.state, k.load_zone, k.capacity_zone, k.utility, k.strip,
           k.cost_group, k.cost_component, k.customer_type
    FROM facts f SEMI JOIN latest USING (family, market, curvestart) JOIN series_keys k USING (series_id)
),
g AS (
    SELECT g.*,
           CASE WHEN rolling_months = 0 THEN start_month ELSE DATE '2026-06-01' END AS lo,
           CASE WHEN rolling_months = 0 THEN end_month
                ELSE CAST(date_trunc('month', DATE '2026-06-01' + 30 * rolling_months) AS DATE) END AS hi
    FROM user_grants g JOIN user_accounts a ON a.user_name = g.user_name AND a.role <> 'admin' AND a.enabled
),
vis AS (
    SELECT a.user_name, r.rid FROM r, user_accounts a WHERE a.role = 'admin'
    UNION
    SELECT g.user_name, r.rid
    FROM r JOIN g USING (family, market, control_area, state, load_zone, capacity_zone, utility, strip, cost_group, cost_component)
    WHERE NOT r.dated OR r.delivery_date BETWEEN g.lo AND g.hi
)
SELECT v.user_name, r.family, r.market, r.curvestart, r.delivery_date, r.month_of_year, r.he, r.control_area, r.state,
       r.load_zone, r.capacity_zone, r.utility, r.strip, r.cost_group, r.cost_component, r.customer_type,
       CASE WHEN r.family = 'loadprofile' THEN round(CAST(r.data AS DOUBLE) / 1000, 10) ELSE r.data END AS data
FROM vis v JOIN r USING (rid)
