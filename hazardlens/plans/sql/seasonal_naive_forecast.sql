-- needs: series_tails, malaria_range
SELECT t.location_key, CAST(g.h AS INTEGER) AS step,
       last_day(CAST(t.last_date + to_months(CAST(g.h AS INTEGER)) AS DATE)) AS date,
       CASE WHEN s.hi - s.lo = 0 THEN 0.0 ELSE (t.malaria_cases - s.lo) / (s.hi - s.lo) END AS p
FROM series_tails t
JOIN range(1, 13) AS g(h) ON t.rd <= t.m AND t.m - t.rd = (g.h - 1) % t.m
CROSS JOIN malaria_range s
