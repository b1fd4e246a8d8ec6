-- Missing values per raw climate column (NULL, plus NaN for floating columns).
SELECT * FROM (
    SELECT 'reading_id' AS column_name, CAST(count_if(reading_id IS NULL) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'station_id' AS column_name, CAST(count_if(station_id IS NULL) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'location_key' AS column_name, CAST(count_if(location_key IS NULL) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'obs_date' AS column_name, CAST(count_if(obs_date IS NULL) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'temperature' AS column_name, CAST(count_if(temperature IS NULL OR isnan(temperature)) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'humidity' AS column_name, CAST(count_if(humidity IS NULL OR isnan(humidity)) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'precipitation' AS column_name, CAST(count_if(precipitation IS NULL OR isnan(precipitation)) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'wind_speed' AS column_name, CAST(count_if(wind_speed IS NULL OR isnan(wind_speed)) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'source' AS column_name, CAST(count_if(source IS NULL) AS BIGINT) AS missing FROM climate_readings
    UNION ALL
    SELECT 'received_at' AS column_name, CAST(count_if(received_at IS NULL) AS BIGINT) AS missing FROM climate_readings
) WHERE missing > 0
