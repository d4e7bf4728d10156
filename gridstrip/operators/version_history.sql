-- Type-2 validity of monthly-family versions, written for DuckDB over the
-- stored energy_curves, charge_curves, tariff_curves and matrix_offers tables.
WITH v AS (
    SELECT 'energy' AS family, market, curvestart, bool_or(cob) AS cob, count(*) AS rows
    FROM energy_curves GROUP BY ALL
    UNION ALL
    SELECT family, market, curvestart, CAST(NULL AS BOOLEAN), count(*) FROM charge_curves GROUP BY ALL
    UNION ALL
    SELECT 'ptc', market, curvestart, CAST(NULL AS BOOLEAN), count(*) FROM tariff_curves GROUP BY ALL
    UNION ALL
    SELECT 'matrix', market, curvestart, CAST(NULL AS BOOLEAN), count(*) FROM matrix_offers GROUP BY ALL
),
w AS (
    SELECT *, CAST(curvestart AS DATE) AS operating_day,
           lead(curvestart) OVER (PARTITION BY family, market, CAST(curvestart AS DATE) ORDER BY curvestart) AS nxt
    FROM v
)
SELECT family, market, curvestart, operating_day, cob,
       coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS curveend,
       nxt IS NULL AS is_current,
       CAST(rows AS BIGINT) AS rows
FROM w
