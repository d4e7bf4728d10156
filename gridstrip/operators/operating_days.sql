-- Distinct publication days per family and market with the day's latest
-- version and its distance from the newest day, written for DuckDB.
WITH v AS (
    SELECT 'energy' AS family, market, curvestart FROM energy_curves
    UNION ALL SELECT family, market, curvestart FROM charge_curves
    UNION ALL SELECT 'ptc', market, curvestart FROM tariff_curves
    UNION ALL SELECT 'matrix', market, curvestart FROM matrix_offers
    UNION ALL SELECT family, market, curvestart FROM hourly_curves
    UNION ALL SELECT family, market, curvestart FROM factor_curves
),
d AS (
    SELECT family, market, CAST(curvestart AS DATE) AS operating_day, max(curvestart) AS latest_version
    FROM v GROUP BY 1, 2, 3
)
SELECT family, market, operating_day, latest_version,
       CAST(row_number() OVER (PARTITION BY family, market ORDER BY operating_day DESC) - 1 AS INTEGER) AS days_back
FROM d
