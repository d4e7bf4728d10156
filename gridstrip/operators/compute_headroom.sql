-- Retail offers against the tariff in force, written for DuckDB.
WITH offers AS (
    SELECT * FROM matrix_offers WHERE contains(sub_cost_component, 'Total Bundled Price')
),
ov AS (
    SELECT DISTINCT market, curvestart FROM offers
),
tdays AS (
    SELECT market, CAST(curvestart AS DATE) AS tday, max(curvestart) AS ptc_version FROM tariff_curves GROUP BY 1, 2
),
inforce AS (
    SELECT ov.market, ov.curvestart, arg_max(t.ptc_version, t.tday) AS ptc_version
    FROM ov JOIN tdays t ON t.market = ov.market AND t.tday <= CAST(ov.curvestart AS DATE)
    GROUP BY 1, 2
),
j AS (
    SELECT o.*, i.ptc_version, t.month, t.utility_name, CAST(t.data AS DOUBLE) AS ptc,
           CAST(o.data AS DOUBLE) / 1000 AS offer
    FROM offers o
    JOIN inforce i ON i.market = o.market AND i.curvestart = o.curvestart
    JOIN tariff_curves t ON t.market = o.market AND t.curvestart = i.ptc_version
                        AND t.month = CAST(date_trunc('month', t.curvestart) AS DATE)
                        AND t.matching_id = o.lookup_id
)
SELECT market, curvestart, control_area, state, load_zone, capacity_zone, utility, strip, cost_group, cost_component,
       term, beginning_date, load_profile, matching_id, lookup_id, ptc_version, month, utility_name, ptc, offer,
       ptc - offer AS headroom,
       CASE WHEN ptc = 0 THEN CASE WHEN ptc - offer < 0 THEN 0.0 END ELSE 100 * (ptc - offer) / ptc END AS headroom_prct
FROM j
