-- needs: monthly_totals
SELECT month, (floor((temperature) * 10 + 0.5 + 1e-9) / 10) AS temperature,
       (floor((rainfall) * 10 + 0.5 + 1e-9) / 10) AS rainfall, malaria, cholera, dengue, diarrheal,
       (floor((flood_severity) * 10 + 0.5 + 1e-9) / 10) AS flood_severity,
       (floor((drought_severity) * 10 + 0.5 + 1e-9) / 10) AS drought_severity
FROM monthly_totals
