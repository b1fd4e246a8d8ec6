-- needs: series_tails, forecast_intervals
SELECT location_key, date, 'history' AS kind, malaria_cases AS value,
       CASE WHEN rd = 1 THEN malaria_cases END AS lower, CASE WHEN rd = 1 THEN malaria_cases END AS upper
FROM series_tails WHERE rd <= 12
UNION ALL
SELECT f.location_key, f.date, 'forecast', f.value, f.lower, f.upper
FROM forecast_intervals f
WHERE NOT EXISTS (SELECT 1 FROM series_tails h WHERE h.rd <= 12 AND h.location_key = f.location_key
                                                 AND h.date = f.date)
