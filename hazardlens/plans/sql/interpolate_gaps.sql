-- needs: monthly_county_series
SELECT location_key, date,
       CASE WHEN temperature IS NOT NULL THEN CAST(temperature AS DOUBLE) WHEN pp_temperature IS NOT NULL AND np_temperature IS NOT NULL THEN pv_temperature + (nv_temperature - pv_temperature) * (pos - pp_temperature) / (np_temperature - pp_temperature) ELSE pv_temperature END AS temperature,
       CASE WHEN humidity IS NOT NULL THEN CAST(humidity AS DOUBLE) WHEN pp_humidity IS NOT NULL AND np_humidity IS NOT NULL THEN pv_humidity + (nv_humidity - pv_humidity) * (pos - pp_humidity) / (np_humidity - pp_humidity) ELSE pv_humidity END AS humidity,
       CASE WHEN precipitation IS NOT NULL THEN CAST(precipitation AS DOUBLE) WHEN pp_precipitation IS NOT NULL AND np_precipitation IS NOT NULL THEN pv_precipitation + (nv_precipitation - pv_precipitation) * (pos - pp_precipitation) / (np_precipitation - pp_precipitation) ELSE pv_precipitation END AS precipitation,
       CASE WHEN wind_speed IS NOT NULL THEN CAST(wind_speed AS DOUBLE) WHEN pp_wind_speed IS NOT NULL AND np_wind_speed IS NOT NULL THEN pv_wind_speed + (nv_wind_speed - pv_wind_speed) * (pos - pp_wind_speed) / (np_wind_speed - pp_wind_speed) ELSE pv_wind_speed END AS wind_speed,
       CASE WHEN malaria_cases IS NOT NULL THEN CAST(malaria_cases AS DOUBLE) WHEN pp_malaria_cases IS NOT NULL AND np_malaria_cases IS NOT NULL THEN pv_malaria_cases + (nv_malaria_cases - pv_malaria_cases) * (pos - pp_malaria_cases) / (np_malaria_cases - pp_malaria_cases) ELSE pv_malaria_cases END AS malaria_cases
FROM (
    SELECT *,
           last_value(CAST(temperature AS DOUBLE) IGNORE NULLS) OVER fwd AS pv_temperature,
           last_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS pp_temperature,
           first_value(CAST(temperature AS DOUBLE) IGNORE NULLS) OVER bwd AS nv_temperature,
           first_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS np_temperature,
           last_value(CAST(humidity AS DOUBLE) IGNORE NULLS) OVER fwd AS pv_humidity,
           last_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS pp_humidity,
           first_value(CAST(humidity AS DOUBLE) IGNORE NULLS) OVER bwd AS nv_humidity,
           first_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS np_humidity,
           last_value(CAST(precipitation AS DOUBLE) IGNORE NULLS) OVER fwd AS pv_precipitation,
           last_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS pp_precipitation,
           first_value(CAST(precipitation AS DOUBLE) IGNORE NULLS) OVER bwd AS nv_precipitation,
           first_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS np_precipitation,
           last_value(CAST(wind_speed AS DOUBLE) IGNORE NULLS) OVER fwd AS pv_wind_speed,
           last_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS pp_wind_speed,
           first_value(CAST(wind_speed AS DOUBLE) IGNORE NULLS) OVER bwd AS nv_wind_speed,
           first_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS np_wind_speed,
           last_value(CAST(malaria_cases AS DOUBLE) IGNORE NULLS) OVER fwd AS pv_malaria_cases,
           last_value(CASE WHEN malaria_cases IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS pp_malaria_cases,
           first_value(CAST(malaria_cases AS DOUBLE) IGNORE NULLS) OVER bwd AS nv_malaria_cases,
           first_value(CASE WHEN malaria_cases IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS np_malaria_cases
    FROM (SELECT location_key, date, temperature, humidity, precipitation, wind_speed, malaria_cases,
                 row_number() OVER (PARTITION BY location_key ORDER BY date) AS pos FROM monthly_county_series)
    WINDOW fwd AS (PARTITION BY location_key ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bwd AS (PARTITION BY location_key ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
