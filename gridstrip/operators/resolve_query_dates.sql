-- Default query dates per family and market (offset one day), written for DuckDB.
WITH v AS (
    SELECT 'energy' AS family, market, curvestart FROM energy_curves
    UNION ALL SELECT family, market, curvestart FROM charge_curves
    UNION ALL SELECT 'ptc', market, curvestart FROM tariff_curves
    UNION ALL SELECT 'matrix', market, curvestart FROM matrix_offers
    UNION ALL SELECT family, market, curvestart FROM hourly_curves
    UNION ALL SELECT family, market, curvestart FROM factor_curves
),
d AS (
    SELECT family, market, max(CAST(curvestart AS DATE)) AS operating_day FROM v GROUP BY 1, 2
),
f AS (
    SELECT *, CAST(operating_day - INTERVAL 1 DAY AS DATE) AS prev FROM d
)
SELECT family, market, operating_day,
       CASE isodow(prev) WHEN 6 THEN CAST(prev - INTERVAL 1 DAY AS DATE)
                         WHEN 7 THEN CAST(prev - INTERVAL 2 DAY AS DATE) ELSE prev END AS first_day,
       CAST(date_trunc('month', operating_day) + INTERVAL 1 MONTH AS DATE) AS start_month,
       CAST(date_trunc('month', operating_day) + INTERVAL 61 MONTH AS DATE) AS end_month
FROM f
