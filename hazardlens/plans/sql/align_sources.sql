-- needs: daily_climate, daily_health
SELECT DISTINCT coalesce(c.location_key, h.location_key) AS location_key, coalesce(c.date, h.date) AS date,
       c.temperature, c.humidity, c.precipitation, c.wind_speed, h.cases, h.deaths, h.hospitalizations,
       h.malaria_cases, h.cholera_cases, h.dengue_cases, h.diarrheal_cases
FROM daily_climate c FULL OUTER JOIN daily_health h ON c.location_key = h.location_key AND c.date = h.date
