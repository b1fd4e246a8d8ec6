-- needs: interpolate_gaps
SELECT location_key, date,
       coalesce(temperature, last_value(temperature IGNORE NULLS) OVER fwd, first_value(temperature IGNORE NULLS) OVER bwd) AS temperature,
       coalesce(humidity, last_value(humidity IGNORE NULLS) OVER fwd, first_value(humidity IGNORE NULLS) OVER bwd) AS humidity,
       coalesce(precipitation, last_value(precipitation IGNORE NULLS) OVER fwd, first_value(precipitation IGNORE NULLS) OVER bwd) AS precipitation,
       coalesce(wind_speed, last_value(wind_speed IGNORE NULLS) OVER fwd, first_value(wind_speed IGNORE NULLS) OVER bwd) AS wind_speed,
       coalesce(malaria_cases, last_value(malaria_cases IGNORE NULLS) OVER fwd, first_value(malaria_cases IGNORE NULLS) OVER bwd) AS malaria_cases
FROM interpolate_gaps
WINDOW fwd AS (PARTITION BY location_key ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bwd AS (PARTITION BY location_key ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
