-- needs: metric_hazard_rows
SELECT location_key, hazard, region_label, lat, lng, bias, climate, history, hazard_signal,
       (floor((s) * 1000 + 0.5 + 1e-9) / 1000) AS score,
       CASE WHEN s >= 0.80 THEN 'critical' WHEN s >= 0.65 THEN 'high' WHEN s >= 0.45 THEN 'medium' ELSE 'low' END
           AS risk_level,
       (floor((greatest(55.0, least(97.0, 58.0 + s * 30.0 + (1.0 - sd) * 8.0 - least(8.0, 30 / 20.0)))) * 10 + 0.5 + 1e-9) / 10) AS confidence,
       list_transform(list_slice(list_sort([
           {'k': -(floor((bias) * 1000 + 0.5 + 1e-9) / 1000), 'i': 0, 'n': 'regional baseline'},
           {'k': -(floor((climate) * 1000 + 0.5 + 1e-9) / 1000), 'i': 1, 'n': 'climate suitability'},
           {'k': -(floor((history) * 1000 + 0.5 + 1e-9) / 1000), 'i': 2, 'n': 'historical burden'},
           {'k': -(floor((hazard_signal) * 1000 + 0.5 + 1e-9) / 1000), 'i': 3, 'n': 'hazard pressure'}]), 1, 3), lambda x: x.n) AS drivers,
       30 AS forecast_horizon_days
FROM (
    SELECT *,
           greatest(0.0, least(1.0, w0 * bias + w1 * climate + w2 * history + w3 * hazard_signal)) AS s,
           sqrt((pow(bias - mu, 2) + pow(climate - mu, 2) + pow(history - mu, 2) + pow(hazard_signal - mu, 2)) / 4.0)
               AS sd
    FROM (SELECT *, (bias + climate + history + hazard_signal) / 4.0 AS mu FROM metric_hazard_rows)
)
