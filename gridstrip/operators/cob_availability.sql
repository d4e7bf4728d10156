-- Whether June 2026 has a current COB and a current intraday energy version
-- per market, written for DuckDB over energy_curves.
WITH v AS (
    SELECT market, curvestart, bool_or(cob) AS cob
    FROM energy_curves
    WHERE CAST(curvestart AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    GROUP BY 1, 2
),
d AS (
    SELECT market, CAST(curvestart AS DATE) AS day, arg_max(cob, curvestart) AS cob
    FROM v GROUP BY 1, 2
)
SELECT market, bool_or(cob) AS has_cob, bool_or(NOT cob) AS has_intraday, CAST(count(*) AS INTEGER) AS days
FROM d GROUP BY 1
