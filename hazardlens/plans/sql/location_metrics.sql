-- needs: recent_climate_means, recent_health_means, decayed_hazard_signal
SELECT d.location_key,
       coalesce((floor((c.t) * 100 + 0.5 + 1e-9) / 100), d.default_temperature) AS temperature,
       coalesce((floor((c.h) * 100 + 0.5 + 1e-9) / 100), d.default_humidity) AS humidity,
       coalesce((floor((c.p) * 100 + 0.5 + 1e-9) / 100), d.default_precipitation) AS precipitation,
       coalesce((floor((c.w) * 100 + 0.5 + 1e-9) / 100), d.default_wind_speed) AS wind_speed,
       coalesce((floor((hm.malaria / CASE WHEN mx.malaria > 0 THEN mx.malaria ELSE 1 END) * 1000 + 0.5 + 1e-9) / 1000), 0) AS malaria_signal,
       coalesce((floor((hm.cholera / CASE WHEN mx.cholera > 0 THEN mx.cholera ELSE 1 END) * 1000 + 0.5 + 1e-9) / 1000), 0) AS cholera_signal,
       coalesce((floor((hm.dengue / CASE WHEN mx.dengue > 0 THEN mx.dengue ELSE 1 END) * 1000 + 0.5 + 1e-9) / 1000), 0) AS dengue_signal,
       coalesce((floor((CASE WHEN cx.p > 0 THEN c.p / cx.p ELSE 0 END) * 1000 + 0.5 + 1e-9) / 1000), 0) AS rainfall_signal,
       coalesce(fl.signal, 0) AS flood_signal,
       coalesce(dr.signal, 0) AS drought_signal,
       coalesce(hw.signal, 0) AS heatwave_signal
FROM districts d
LEFT JOIN recent_climate_means c USING (location_key)
LEFT JOIN recent_health_means hm USING (location_key)
LEFT JOIN (SELECT * FROM decayed_hazard_signal WHERE disaster_type = 'flood') fl USING (location_key)
LEFT JOIN (SELECT * FROM decayed_hazard_signal WHERE disaster_type = 'drought') dr USING (location_key)
LEFT JOIN (SELECT * FROM decayed_hazard_signal WHERE disaster_type = 'heatwave') hw USING (location_key)
CROSS JOIN (SELECT max(p) AS p FROM recent_climate_means) cx
CROSS JOIN (SELECT max(malaria) AS malaria, max(cholera) AS cholera, max(dengue) AS dengue
            FROM recent_health_means) mx
