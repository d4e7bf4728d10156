-- Per enabled recipient, up to nine of today's (2026-06-30) out-of-bounds
-- prompt-month alerts; written for DuckDB on top of the price_alerts statement.
WITH a AS (
__PRICE_ALERTS__
),
t AS (
    SELECT * FROM a
    WHERE CAST(curvestart AS DATE) = DATE '2026-06-30' AND month = DATE '2026-07-01' AND NOT within_bounds
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY pct DESC NULLS LAST, curvestart DESC) = 1
),
vis AS (
    SELECT u.user_name, t.* FROM user_accounts u JOIN t ON u.enabled AND u.role <> 'readonly'
    UNION
    SELECT u.user_name, t.* FROM user_accounts u
    JOIN user_grants g ON g.user_name = u.user_name AND g.family = 'energy' AND g.strip = '5x16'
    JOIN t ON t.market = g.market AND t.load_zone = g.load_zone
    WHERE u.enabled AND u.role = 'readonly'
)
SELECT user_name, CAST(position AS INTEGER) AS position, location, market, shift, pct, direction FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY pct DESC NULLS LAST, location) AS position FROM vis
) WHERE position <= 9
