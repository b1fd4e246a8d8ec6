-- needs: daily_climate
SELECT d.* FROM daily_climate d
CROSS JOIN (SELECT avg(temperature) AS mt, stddev_pop(temperature) AS st, avg(humidity) AS mh, stddev_pop(humidity) AS sh,
                   avg(precipitation) AS mp, stddev_pop(precipitation) AS sp, avg(wind_speed) AS mw,
                   stddev_pop(wind_speed) AS sw FROM daily_climate) s
WHERE coalesce(abs(CASE WHEN s.st = 0 THEN 0.0 ELSE (d.temperature - s.mt) / s.st END) < 3, true)
  AND coalesce(abs(CASE WHEN s.sh = 0 THEN 0.0 ELSE (d.humidity - s.mh) / s.sh END) < 3, true)
  AND coalesce(abs(CASE WHEN s.sp = 0 THEN 0.0 ELSE (d.precipitation - s.mp) / s.sp END) < 3, true)
  AND coalesce(abs(CASE WHEN s.sw = 0 THEN 0.0 ELSE (d.wind_speed - s.mw) / s.sw END) < 3, true)
