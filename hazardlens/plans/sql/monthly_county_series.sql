-- needs: resample_monthly, daily_health
SELECT coalesce(c.location_key, h.location_key) AS location_key, coalesce(c.date, h.date) AS date,
       c.temperature, c.humidity, c.precipitation, c.wind_speed, h.malaria_cases, h.cases
FROM resample_monthly c
FULL OUTER JOIN (SELECT location_key, last_day(date) AS date, CAST(sum(malaria_cases) AS BIGINT) AS malaria_cases,
                        CAST(sum(cases) AS BIGINT) AS cases
                 FROM daily_health GROUP BY location_key, last_day(date)) h
    ON c.location_key = h.location_key AND c.date = h.date
