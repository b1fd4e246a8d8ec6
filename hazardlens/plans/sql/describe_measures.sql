-- needs: daily_climate
SELECT 'temperature' AS column_name, count(temperature) AS count, avg(CAST(temperature AS DOUBLE)) AS mean, stddev_samp(CAST(temperature AS DOUBLE)) AS stddev, min(CAST(temperature AS DOUBLE)) AS min, quantile_cont(CAST(temperature AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(temperature AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(temperature AS DOUBLE), 0.75) AS p75, max(CAST(temperature AS DOUBLE)) AS max FROM daily_climate
UNION ALL
SELECT 'humidity' AS column_name, count(humidity) AS count, avg(CAST(humidity AS DOUBLE)) AS mean, stddev_samp(CAST(humidity AS DOUBLE)) AS stddev, min(CAST(humidity AS DOUBLE)) AS min, quantile_cont(CAST(humidity AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(humidity AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(humidity AS DOUBLE), 0.75) AS p75, max(CAST(humidity AS DOUBLE)) AS max FROM daily_climate
UNION ALL
SELECT 'precipitation' AS column_name, count(precipitation) AS count, avg(CAST(precipitation AS DOUBLE)) AS mean, stddev_samp(CAST(precipitation AS DOUBLE)) AS stddev, min(CAST(precipitation AS DOUBLE)) AS min, quantile_cont(CAST(precipitation AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(precipitation AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(precipitation AS DOUBLE), 0.75) AS p75, max(CAST(precipitation AS DOUBLE)) AS max FROM daily_climate
UNION ALL
SELECT 'wind_speed' AS column_name, count(wind_speed) AS count, avg(CAST(wind_speed AS DOUBLE)) AS mean, stddev_samp(CAST(wind_speed AS DOUBLE)) AS stddev, min(CAST(wind_speed AS DOUBLE)) AS min, quantile_cont(CAST(wind_speed AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(wind_speed AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(wind_speed AS DOUBLE), 0.75) AS p75, max(CAST(wind_speed AS DOUBLE)) AS max FROM daily_climate
UNION ALL
SELECT 'n_stations' AS column_name, count(n_stations) AS count, avg(CAST(n_stations AS DOUBLE)) AS mean, stddev_samp(CAST(n_stations AS DOUBLE)) AS stddev, min(CAST(n_stations AS DOUBLE)) AS min, quantile_cont(CAST(n_stations AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(n_stations AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(n_stations AS DOUBLE), 0.75) AS p75, max(CAST(n_stations AS DOUBLE)) AS max FROM daily_climate
