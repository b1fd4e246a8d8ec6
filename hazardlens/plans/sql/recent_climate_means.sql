-- needs: climate_as_of, daily_climate
SELECT location_key, avg(temperature) AS t, avg(humidity) AS h, avg(precipitation) AS p, avg(wind_speed) AS w
FROM daily_climate, climate_as_of
WHERE date >= CAST(as_of - INTERVAL 30 DAY AS DATE)
GROUP BY location_key
