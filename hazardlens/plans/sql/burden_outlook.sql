-- needs: monthly_county_series, forecast_intervals
SELECT r.location_key, r.date, r.kind, r.burden, t.recent_mean_temperature
FROM (
    SELECT location_key, date, 'history' AS kind, CAST(cases AS DOUBLE) AS burden
    FROM (SELECT *, max(date) OVER (PARTITION BY location_key) AS last FROM monthly_county_series)
    WHERE date > CAST(last - INTERVAL 90 DAY AS DATE)
    UNION ALL
    SELECT location_key, date, 'forecast', value FROM forecast_intervals
) r
LEFT JOIN (
    SELECT location_key, avg(temperature) AS recent_mean_temperature
    FROM (SELECT *, max(date) OVER (PARTITION BY location_key) AS last FROM monthly_county_series)
    WHERE date > CAST(last - INTERVAL 90 DAY AS DATE)
    GROUP BY location_key
) t USING (location_key)
