-- needs: location_metrics, hazard_weights
-- Five hazard rows per county with bias, suitability, history and hazard signal.
SELECT m.location_key, d.climate_region || ' (' || d.county_label || ')' AS region_label, d.lat, d.lng, d.ordinal,
       h.hazard, h.hazard_order,
       CAST(h.w0 AS DOUBLE) AS w0, CAST(h.w1 AS DOUBLE) AS w1, CAST(h.w2 AS DOUBLE) AS w2, CAST(h.w3 AS DOUBLE) AS w3,
       greatest(0.0, least(1.0, CASE h.hazard WHEN 'malaria' THEN d.bias_malaria WHEN 'cholera' THEN d.bias_cholera
           WHEN 'dengue' THEN d.bias_dengue WHEN 'floods' THEN d.bias_floods ELSE d.bias_drought END)) AS bias,
       CASE h.hazard
           WHEN 'malaria' THEN 0.40 * greatest(0.0, 1.0 - greatest(22.0 - m.temperature, m.temperature - 30.0, 0.0) / 8.0)
                             + 0.30 * greatest(0.0, 1.0 - greatest(60.0 - m.humidity, m.humidity - 85.0, 0.0) / 25.0)
                             + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - m.precipitation, m.precipitation - 18.0, 0.0) / 16.0)
           WHEN 'cholera' THEN 0.20 * greatest(0.0, 1.0 - greatest(24.0 - m.temperature, m.temperature - 32.0, 0.0) / 10.0)
                             + 0.30 * greatest(0.0, 1.0 - greatest(65.0 - m.humidity, 0.0) / 25.0)
                             + 0.50 * greatest(0.0, 1.0 - greatest(7.0 - m.precipitation, 0.0) / 14.0)
           WHEN 'dengue' THEN 0.35 * greatest(0.0, 1.0 - greatest(24.0 - m.temperature, m.temperature - 32.0, 0.0) / 10.0)
                            + 0.35 * greatest(0.0, 1.0 - greatest(65.0 - m.humidity, 0.0) / 25.0)
                            + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - m.precipitation, m.precipitation - 16.0, 0.0) / 16.0)
           WHEN 'floods' THEN 0.55 * greatest(0.0, 1.0 - greatest(8.0 - m.precipitation, 0.0) / 16.0)
                            + 0.20 * greatest(0.0, 1.0 - greatest(65.0 - m.humidity, 0.0) / 25.0)
                            + 0.15 * greatest(0.0, 1.0 - greatest(4.5 - m.wind_speed, 0.0) / 3.0)
                            + 0.10 * greatest(0.0, 1.0 - greatest(20.0 - m.temperature, m.temperature - 28.0, 0.0) / 10.0)
           ELSE 0.50 * greatest(0.0, 1.0 - greatest(m.precipitation - 5.0, 0.0) / 10.0)
              + 0.25 * greatest(0.0, 1.0 - greatest(26.0 - m.temperature, 0.0) / 10.0)
              + 0.25 * greatest(0.0, 1.0 - greatest(m.humidity - 60.0, 0.0) / 25.0)
       END AS climate,
       greatest(0.0, least(1.0, CASE h.hazard
           WHEN 'malaria' THEN m.malaria_signal WHEN 'cholera' THEN m.cholera_signal
           WHEN 'dengue' THEN m.dengue_signal
           WHEN 'floods' THEN greatest(m.flood_signal, 0.6 * m.rainfall_signal)
           ELSE greatest(m.drought_signal, 0.6 * m.heatwave_signal) END)) AS history,
       greatest(0.0, least(1.0, CASE h.hazard
           WHEN 'malaria' THEN greatest(0.35 * m.rainfall_signal, 0.25 * m.flood_signal)
           WHEN 'cholera' THEN greatest(m.flood_signal, 0.7 * m.rainfall_signal)
           WHEN 'dengue' THEN greatest(0.5 * m.rainfall_signal, 0.35 * m.flood_signal)
           WHEN 'floods' THEN greatest(m.flood_signal, m.rainfall_signal)
           ELSE greatest(m.drought_signal, 0.8 * m.heatwave_signal) END)) AS hazard_signal
FROM location_metrics m
JOIN districts d USING (location_key)
CROSS JOIN hazard_weights h
