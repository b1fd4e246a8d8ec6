-- needs: risk_matrix, top_threat_per_location
SELECT m.*, z.*
FROM (SELECT count_if(risk_level <> 'low') AS alerts, count(*) AS forecasts,
             count_if(risk_level = 'critical') AS critical, avg(confidence) AS mean_confidence FROM risk_matrix) m
CROSS JOIN (SELECT count(*) AS zones, count_if(risk_level = 'critical') AS zones_critical,
                   count_if(risk_level = 'high') AS zones_high, count_if(risk_level = 'medium') AS zones_medium,
                   count_if(risk_level = 'low') AS zones_low FROM top_threat_per_location) z
