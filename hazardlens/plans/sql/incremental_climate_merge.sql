-- The latest reading per station and day (by received_at, then reading_id), NaN stored as NULL.
SELECT station_id, obs_date, reading_id, location_key,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       source, received_at
FROM climate_readings
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY received_at DESC, reading_id DESC) = 1
