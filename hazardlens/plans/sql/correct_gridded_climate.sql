-- needs: gridded_days, zscore_outlier_filter
SELECT * FROM (
WITH stations AS (
    UNPIVOT (SELECT location_key, date, temperature, humidity, precipitation, wind_speed FROM zscore_outlier_filter)
    ON temperature, humidity, precipitation, wind_speed INTO NAME measure VALUE station
), pairs AS (
    SELECT g.location_key, month(g.date) AS m, g.measure, s.station, g.value
    FROM gridded_days g JOIN stations s USING (location_key, date, measure) WHERE g.value IS NOT NULL AND NOT isnan(s.station)
), used AS (
    SELECT k.location_key, k.m, k.measure, p.station, p.value
    FROM (SELECT DISTINCT location_key, month(date) AS m, measure FROM gridded_days) k
    JOIN pairs p ON p.m = k.m AND p.measure = k.measure AND (p.location_key = k.location_key OR NOT EXISTS (
        SELECT 1 FROM pairs o WHERE o.location_key = k.location_key AND o.m = k.m AND o.measure = k.measure))
), fits AS (
    SELECT location_key, m, measure,
           CASE WHEN measure IN ('temperature', 'humidity') THEN avg(station) - avg(value) ELSE 0 END AS shift,
           CASE WHEN measure IN ('temperature', 'humidity') OR avg(value) = 0 THEN 1 ELSE avg(station) / avg(value) END AS factor
    FROM used GROUP BY location_key, m, measure
), errors AS (
    SELECT location_key, m, measure, f.shift, f.factor, sqrt(avg((u.station - u.value * f.factor - f.shift) ** 2)) AS error
    FROM used u JOIN fits f USING (location_key, m, measure) GROUP BY location_key, m, measure, f.shift, f.factor
), corrected AS (
    SELECT g.location_key, g.date, g.measure, g.value * coalesce(e.factor, 1) + coalesce(e.shift, 0) AS value, e.error
    FROM gridded_days g LEFT JOIN errors e ON e.location_key = g.location_key AND e.m = month(g.date) AND e.measure = g.measure
)
SELECT location_key, date,
       max(value) FILTER (measure = 'temperature') AS temperature, max(value) FILTER (measure = 'humidity') AS humidity,
       max(value) FILTER (measure = 'precipitation') AS precipitation, max(value) FILTER (measure = 'wind_speed') AS wind_speed,
       max(error) FILTER (measure = 'temperature') AS temperature_error, max(error) FILTER (measure = 'humidity') AS humidity_error,
       max(error) FILTER (measure = 'precipitation') AS precipitation_error, max(error) FILTER (measure = 'wind_speed') AS wind_speed_error
FROM corrected GROUP BY location_key, date
)
