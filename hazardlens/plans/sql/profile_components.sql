-- needs: hazard_weights
-- Five hazard rows per profile from its defaults alone; history and hazard signal equal the bias.
SELECT d.location_key, w.hazard, w.hazard_order, 30 AS horizon_days,
       CAST(w.w0 AS DOUBLE) AS w0, CAST(w.w1 AS DOUBLE) AS w1, CAST(w.w2 AS DOUBLE) AS w2, CAST(w.w3 AS DOUBLE) AS w3,
       greatest(0.0, least(1.0, CASE w.hazard WHEN 'malaria' THEN d.bias_malaria WHEN 'cholera' THEN d.bias_cholera WHEN 'dengue' THEN d.bias_dengue WHEN 'floods' THEN d.bias_floods ELSE d.bias_drought END)) AS bias,
       CASE w.hazard
           WHEN 'malaria' THEN 0.40 * greatest(0.0, 1.0 - greatest(22.0 - d.default_temperature, d.default_temperature - 30.0, 0.0) / 8.0) + 0.30 * greatest(0.0, 1.0 - greatest(60.0 - d.default_humidity, d.default_humidity - 85.0, 0.0) / 25.0) + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - d.default_precipitation, d.default_precipitation - 18.0, 0.0) / 16.0)
           WHEN 'cholera' THEN 0.20 * greatest(0.0, 1.0 - greatest(24.0 - d.default_temperature, d.default_temperature - 32.0, 0.0) / 10.0) + 0.30 * greatest(0.0, 1.0 - greatest(65.0 - d.default_humidity, 0.0) / 25.0) + 0.50 * greatest(0.0, 1.0 - greatest(7.0 - d.default_precipitation, 0.0) / 14.0)
           WHEN 'dengue' THEN 0.35 * greatest(0.0, 1.0 - greatest(24.0 - d.default_temperature, d.default_temperature - 32.0, 0.0) / 10.0) + 0.35 * greatest(0.0, 1.0 - greatest(65.0 - d.default_humidity, 0.0) / 25.0) + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - d.default_precipitation, d.default_precipitation - 16.0, 0.0) / 16.0)
           WHEN 'floods' THEN 0.55 * greatest(0.0, 1.0 - greatest(8.0 - d.default_precipitation, 0.0) / 16.0) + 0.20 * greatest(0.0, 1.0 - greatest(65.0 - d.default_humidity, 0.0) / 25.0) + 0.15 * greatest(0.0, 1.0 - greatest(4.5 - d.default_wind_speed, 0.0) / 3.0) + 0.10 * greatest(0.0, 1.0 - greatest(20.0 - d.default_temperature, d.default_temperature - 28.0, 0.0) / 10.0)
           ELSE 0.50 * greatest(0.0, 1.0 - greatest(d.default_precipitation - 5.0, 0.0) / 10.0) + 0.25 * greatest(0.0, 1.0 - greatest(26.0 - d.default_temperature, 0.0) / 10.0) + 0.25 * greatest(0.0, 1.0 - greatest(d.default_humidity - 60.0, 0.0) / 25.0) END AS climate,
       greatest(0.0, least(1.0, CASE w.hazard WHEN 'malaria' THEN d.bias_malaria WHEN 'cholera' THEN d.bias_cholera WHEN 'dengue' THEN d.bias_dengue WHEN 'floods' THEN d.bias_floods ELSE d.bias_drought END)) AS history,
       greatest(0.0, least(1.0, CASE w.hazard WHEN 'malaria' THEN d.bias_malaria WHEN 'cholera' THEN d.bias_cholera WHEN 'dengue' THEN d.bias_dengue WHEN 'floods' THEN d.bias_floods ELSE d.bias_drought END)) AS hazard_signal
FROM districts d CROSS JOIN hazard_weights w
