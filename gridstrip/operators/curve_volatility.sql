-- Sample deviation of the daily log moves of round-the-clock prices, written for DuckDB.
WITH atc AS (__AROUND_THE_CLOCK__),
current AS (SELECT market, max(curvestart) AS curvestart FROM energy_curves GROUP BY market, CAST(curvestart AS DATE)),
prices AS (
    SELECT market, control_area, state, load_zone, capacity_zone, utility, cost_group, cost_component,
           sub_cost_component, month, curvestart, min(data) AS price
    FROM atc SEMI JOIN current USING (market, curvestart)
    WHERE blocks >= 3 AND data > 0
    GROUP BY ALL
),
moves AS (
    SELECT *, ln(CAST(price AS DOUBLE) / CAST(lag(price) OVER (
        PARTITION BY market, control_area, state, load_zone, capacity_zone, utility, cost_group, cost_component,
                     sub_cost_component, month ORDER BY curvestart) AS DOUBLE)) AS move
    FROM prices
)
SELECT market, control_area, state, load_zone, capacity_zone, utility, cost_group, cost_component, sub_cost_component,
       month, CAST(count(*) AS INTEGER) AS days, stddev_samp(move) AS volatility
FROM moves
GROUP BY market, control_area, state, load_zone, capacity_zone, utility, cost_group, cost_component,
         sub_cost_component, month
