-- needs: climate_as_of, daily_health
SELECT location_key, avg(malaria_cases) AS malaria, avg(cholera_cases) AS cholera, avg(dengue_cases) AS dengue
FROM daily_health, climate_as_of
WHERE date >= CAST(as_of - INTERVAL 30 DAY AS DATE)
GROUP BY location_key
