-- needs: daily_climate
SELECT s.location_key, s.date, m.temperature, m.humidity, m.precipitation, m.wind_speed
FROM (
    SELECT location_key,
           last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))
                         AS DATE)) AS date
    FROM (SELECT location_key, min(date) AS lo, max(date) AS hi FROM daily_climate GROUP BY location_key)
) s
LEFT JOIN (SELECT location_key, last_day(date) AS date, avg(temperature) AS temperature, avg(humidity) AS humidity,
                  avg(precipitation) AS precipitation, avg(wind_speed) AS wind_speed
           FROM daily_climate GROUP BY location_key, last_day(date)) m
    ON m.location_key = s.location_key AND m.date = s.date
