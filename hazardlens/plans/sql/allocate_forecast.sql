-- needs: forecast_intervals, daily_health
SELECT f.location_key, f.step, e.entity, f.value * coalesce(r.ratio, 0.1) AS value,
       f.value * coalesce(r.ratio, 0.1) * 0.85 AS lower, f.value * coalesce(r.ratio, 0.1) * 1.15 AS upper
FROM forecast_intervals f
CROSS JOIN (VALUES ('cholera'), ('dengue'), ('diarrheal')) AS e(entity)
LEFT JOIN (
    SELECT location_key, entity,
           CASE WHEN mal > 0 THEN val / mal ELSE 1.0 END AS ratio
    FROM (SELECT location_key, avg(m) AS mal, avg(c) AS cholera, avg(d) AS dengue, avg(x) AS diarrheal
          FROM (SELECT location_key, last_day(date), sum(malaria_cases) AS m, sum(cholera_cases) AS c,
                       sum(dengue_cases) AS d, sum(diarrheal_cases) AS x
                FROM daily_health GROUP BY location_key, last_day(date))
          GROUP BY location_key)
    UNPIVOT (val FOR entity IN (cholera, dengue, diarrheal))
) r ON r.location_key = f.location_key AND r.entity = e.entity
