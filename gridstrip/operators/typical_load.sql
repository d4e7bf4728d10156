-- Mean hourly load history per load-profile version and series by month of
-- year, leap-year flag, day type and hour ending, written for DuckDB.
SELECT market, curvestart, series_id,
       CAST(month(delivery_date) AS INTEGER) AS month_of_year,
       (year(delivery_date) % 4 = 0 AND year(delivery_date) % 100 <> 0) OR year(delivery_date) % 400 = 0 AS leap_year,
       CASE WHEN isodow(delivery_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
       he,
       avg(CAST(data AS DOUBLE)) / 1000 AS load,
       count(*) AS rows
FROM hourly_curves
WHERE family = 'loadprofile' AND data IS NOT NULL
GROUP BY ALL
