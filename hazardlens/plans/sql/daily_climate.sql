-- One row per county and day: means of the latest reading per station and day.
SELECT location_key, obs_date AS date,
       avg(temperature) AS temperature, avg(humidity) AS humidity,
       avg(precipitation) AS precipitation, avg(wind_speed) AS wind_speed,
       count(*) AS n_stations
FROM (
    SELECT location_key, obs_date,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
           CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed
    FROM climate_readings
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY received_at DESC, reading_id DESC) = 1
)
GROUP BY location_key, obs_date
