-- needs: daily_climate
SELECT d.as_of,
       (floor((avg(temperature)) * 10 + 0.5 + 1e-9) / 10) AS temperature,
       (floor((avg(humidity)) * 10 + 0.5 + 1e-9) / 10) AS humidity,
       (floor((avg(precipitation)) * 10 + 0.5 + 1e-9) / 10) AS precipitation,
       (floor((avg(wind_speed)) * 10 + 0.5 + 1e-9) / 10) AS wind_speed,
       (floor((sqrt(avg(pow(temperature - o.mt, 2)))) * 1000 + 0.5 + 1e-9) / 1000) AS temperature_rms_anomaly
FROM daily_climate
CROSS JOIN (SELECT max(date) AS as_of FROM daily_climate) d
CROSS JOIN (SELECT avg(temperature) AS mt FROM daily_climate) o
WHERE date = d.as_of
GROUP BY d.as_of
