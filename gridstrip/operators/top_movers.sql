-- Per user, today's (2026-06-30) prompt-month alerts at watched nodes, one per
-- location, filtered by grants, top nine by percent; written for DuckDB on
-- top of the price_alerts statement.
WITH a AS (
__PRICE_ALERTS__
),
t AS (
    SELECT * FROM a
    WHERE CAST(curvestart AS DATE) = DATE '2026-06-30' AND month = DATE '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY pct DESC NULLS LAST, curvestart DESC) = 1
),
vis AS (
    SELECT u.user_name, t.* FROM user_accounts u JOIN t ON u.role = 'admin'
    UNION
    SELECT u.user_name, t.* FROM user_accounts u
    JOIN user_grants g ON g.user_name = u.user_name AND g.family = 'energy' AND g.strip = '5x16'
    JOIN t ON t.market = g.market AND t.load_zone = g.load_zone
    WHERE u.role <> 'admin' AND u.enabled
)
SELECT user_name, CAST(rank AS INTEGER) AS rank, location, market, curvestart, shift, pct, direction FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY pct DESC NULLS LAST, location) AS rank FROM vis
) WHERE rank <= 9
