-- Every energy version with its COB and history flags, written for DuckDB.
WITH v AS (
    SELECT market, curvestart, bool_or(cob) AS cob FROM energy_curves GROUP BY 1, 2
)
SELECT market, CAST(curvestart AS DATE) AS operating_day, curvestart, cob,
       lead(curvestart) OVER (PARTITION BY market, CAST(curvestart AS DATE) ORDER BY curvestart) IS NOT NULL AS history
FROM v
