-- needs: seasonal_naive_forecast, malaria_range
SELECT f.location_key, f.step, f.date, f.p * (s.hi - s.lo) + s.lo AS value,
       CASE WHEN f.p IS NOT NULL THEN greatest(0.0, least(1.0, f.p - CAST(1.96 AS DOUBLE) * CAST(0.02 AS DOUBLE)
           * sqrt(CAST(f.step AS DOUBLE)))) * (s.hi - s.lo) + s.lo END AS lower,
       CASE WHEN f.p IS NOT NULL THEN greatest(0.0, least(1.0, f.p + CAST(1.96 AS DOUBLE) * CAST(0.02 AS DOUBLE)
           * sqrt(CAST(f.step AS DOUBLE)))) * (s.hi - s.lo) + s.lo END AS upper
FROM seasonal_naive_forecast f CROSS JOIN malaria_range s
