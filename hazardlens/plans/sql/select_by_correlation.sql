-- needs: add_lag_features
SELECT feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank
FROM (
    SELECT 'temperature' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(temperature) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(temperature, malaria_cases) / (stddev_pop(temperature) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'humidity' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(humidity) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(humidity, malaria_cases) / (stddev_pop(humidity) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'precipitation' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(precipitation) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(precipitation, malaria_cases) / (stddev_pop(precipitation) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'wind_speed' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(wind_speed) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(wind_speed, malaria_cases) / (stddev_pop(wind_speed) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'temperature_lag_1' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(temperature_lag_1) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(temperature_lag_1, malaria_cases) / (stddev_pop(temperature_lag_1) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'humidity_lag_1' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(humidity_lag_1) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(humidity_lag_1, malaria_cases) / (stddev_pop(humidity_lag_1) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'precipitation_lag_1' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(precipitation_lag_1) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(precipitation_lag_1, malaria_cases) / (stddev_pop(precipitation_lag_1) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'wind_speed_lag_1' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(wind_speed_lag_1) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(wind_speed_lag_1, malaria_cases) / (stddev_pop(wind_speed_lag_1) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'malaria_cases_lag_1' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(malaria_cases_lag_1) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(malaria_cases_lag_1, malaria_cases) / (stddev_pop(malaria_cases_lag_1) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'temperature_lag_2' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(temperature_lag_2) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(temperature_lag_2, malaria_cases) / (stddev_pop(temperature_lag_2) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'humidity_lag_2' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(humidity_lag_2) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(humidity_lag_2, malaria_cases) / (stddev_pop(humidity_lag_2) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'precipitation_lag_2' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(precipitation_lag_2) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(precipitation_lag_2, malaria_cases) / (stddev_pop(precipitation_lag_2) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'wind_speed_lag_2' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(wind_speed_lag_2) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(wind_speed_lag_2, malaria_cases) / (stddev_pop(wind_speed_lag_2) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'malaria_cases_lag_2' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(malaria_cases_lag_2) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(malaria_cases_lag_2, malaria_cases) / (stddev_pop(malaria_cases_lag_2) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'temperature_lag_3' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(temperature_lag_3) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(temperature_lag_3, malaria_cases) / (stddev_pop(temperature_lag_3) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'humidity_lag_3' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(humidity_lag_3) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(humidity_lag_3, malaria_cases) / (stddev_pop(humidity_lag_3) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'precipitation_lag_3' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(precipitation_lag_3) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(precipitation_lag_3, malaria_cases) / (stddev_pop(precipitation_lag_3) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'wind_speed_lag_3' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(wind_speed_lag_3) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(wind_speed_lag_3, malaria_cases) / (stddev_pop(wind_speed_lag_3) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
    UNION ALL
    SELECT 'malaria_cases_lag_3' AS feature, CASE WHEN count(*) >= 2 AND stddev_pop(malaria_cases_lag_3) > 0 AND stddev_pop(malaria_cases) > 0 THEN covar_pop(malaria_cases_lag_3, malaria_cases) / (stddev_pop(malaria_cases_lag_3) * stddev_pop(malaria_cases)) END AS r FROM add_lag_features
)
WHERE abs(r) > 0.7
