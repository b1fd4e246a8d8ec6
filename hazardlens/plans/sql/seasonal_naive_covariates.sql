-- needs: series_tails
SELECT t.location_key, CAST(g.i AS INTEGER) AS step,
       last_day(CAST(t.last_date + to_months(CAST(g.i + 1 AS INTEGER)) AS DATE)) AS date,
       t.temperature, t.humidity, t.precipitation, t.wind_speed
FROM series_tails t
JOIN range(12) AS g(i) ON t.rd <= t.m AND t.m - t.rd = g.i % t.m
