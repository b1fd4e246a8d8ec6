-- needs: fill_forward_backward
SELECT * FROM (
    SELECT location_key, date, temperature, humidity, precipitation, wind_speed, malaria_cases,
           lag(temperature, 1) OVER (PARTITION BY location_key ORDER BY date) AS temperature_lag_1,
           lag(humidity, 1) OVER (PARTITION BY location_key ORDER BY date) AS humidity_lag_1,
           lag(precipitation, 1) OVER (PARTITION BY location_key ORDER BY date) AS precipitation_lag_1,
           lag(wind_speed, 1) OVER (PARTITION BY location_key ORDER BY date) AS wind_speed_lag_1,
           lag(malaria_cases, 1) OVER (PARTITION BY location_key ORDER BY date) AS malaria_cases_lag_1,
           lag(temperature, 2) OVER (PARTITION BY location_key ORDER BY date) AS temperature_lag_2,
           lag(humidity, 2) OVER (PARTITION BY location_key ORDER BY date) AS humidity_lag_2,
           lag(precipitation, 2) OVER (PARTITION BY location_key ORDER BY date) AS precipitation_lag_2,
           lag(wind_speed, 2) OVER (PARTITION BY location_key ORDER BY date) AS wind_speed_lag_2,
           lag(malaria_cases, 2) OVER (PARTITION BY location_key ORDER BY date) AS malaria_cases_lag_2,
           lag(temperature, 3) OVER (PARTITION BY location_key ORDER BY date) AS temperature_lag_3,
           lag(humidity, 3) OVER (PARTITION BY location_key ORDER BY date) AS humidity_lag_3,
           lag(precipitation, 3) OVER (PARTITION BY location_key ORDER BY date) AS precipitation_lag_3,
           lag(wind_speed, 3) OVER (PARTITION BY location_key ORDER BY date) AS wind_speed_lag_3,
           lag(malaria_cases, 3) OVER (PARTITION BY location_key ORDER BY date) AS malaria_cases_lag_3
    FROM fill_forward_backward
)
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND precipitation IS NOT NULL AND wind_speed IS NOT NULL AND malaria_cases IS NOT NULL AND temperature_lag_1 IS NOT NULL AND humidity_lag_1 IS NOT NULL AND precipitation_lag_1 IS NOT NULL AND wind_speed_lag_1 IS NOT NULL AND malaria_cases_lag_1 IS NOT NULL AND temperature_lag_2 IS NOT NULL AND humidity_lag_2 IS NOT NULL AND precipitation_lag_2 IS NOT NULL AND wind_speed_lag_2 IS NOT NULL AND malaria_cases_lag_2 IS NOT NULL AND temperature_lag_3 IS NOT NULL AND humidity_lag_3 IS NOT NULL AND precipitation_lag_3 IS NOT NULL AND wind_speed_lag_3 IS NOT NULL AND malaria_cases_lag_3 IS NOT NULL
