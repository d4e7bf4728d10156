-- Hourly and factor facts with the catalog's labels, written for DuckDB.
WITH facts AS (
    SELECT family, market, curvestart, series_id, delivery_date, CAST(NULL AS INTEGER) AS month_of_year, he, data
    FROM hourly_curves
    UNION ALL
    SELECT family, market, curvestart, series_id, CAST(NULL AS DATE), month_of_year, he, data
    FROM factor_curves
)
SELECT f.family, k.family AS series_family, f.market, f.curvestart, f.series_id, f.delivery_date, f.month_of_year,
       f.he, f.data, k.control_area, k.state, k.load_zone, k.capacity_zone, k.utility, k.strip, k.cost_group,
       k.cost_component, k.customer_type
FROM facts f JOIN series_keys k ON k.series_id = f.series_id
