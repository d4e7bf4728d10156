-- Headroom rows of each market's newest offer version, rounded for display,
-- written for DuckDB on top of the compute_headroom statement.
WITH h AS (
__COMPUTE_HEADROOM__
),
newest AS (SELECT market, max(curvestart) AS curvestart FROM h GROUP BY 1)
SELECT h.market, h.curvestart, state, load_zone, utility, cost_component AS customer_type, term, beginning_date,
       load_profile, lookup_id, month, utility_name,
       round(ptc, 5) AS ptc, round(offer, 5) AS offer, round(headroom, 5) AS headroom,
       round(headroom_prct, 2) AS headroom_prct
FROM h JOIN newest n ON n.market = h.market AND n.curvestart = h.curvestart
