-- needs: zscore_outlier_filter, daily_health
SELECT m.location_key, m.month, precipitation, precipitation_normal,
       round(precipitation - precipitation_normal, 6) AS precipitation_anomaly, temperature, temperature_normal,
       round(temperature - temperature_normal, 6) AS temperature_anomaly, h.cases
FROM (
    SELECT *, avg(precipitation) OVER same_month AS precipitation_normal, avg(temperature) OVER same_month AS temperature_normal
    FROM (SELECT location_key, CAST(date_trunc('month', date) AS DATE) AS month, avg(precipitation) AS precipitation,
                 avg(temperature) AS temperature
          FROM zscore_outlier_filter GROUP BY location_key, date_trunc('month', date))
    WINDOW same_month AS (PARTITION BY location_key, month(month))
) m
LEFT JOIN (SELECT location_key, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(cases) AS BIGINT) AS cases
           FROM daily_health GROUP BY location_key, date_trunc('month', date)) h
       ON h.location_key = m.location_key AND h.month = m.month
