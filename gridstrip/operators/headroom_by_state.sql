-- Mean and population standard deviation of headroom per state and overall,
-- written for DuckDB on top of the latest_headroom statement.
WITH h AS (
__LATEST_HEADROOM__
), r AS (SELECT * FROM h WHERE headroom IS NOT NULL)
SELECT 'state' AS level, state, avg(headroom) AS mean_headroom, stddev_pop(headroom) AS std_headroom, count(*) AS offers
FROM r GROUP BY state
UNION ALL
SELECT 'all', NULL, avg(headroom), stddev_pop(headroom), count(*) FROM r HAVING count(*) > 0
