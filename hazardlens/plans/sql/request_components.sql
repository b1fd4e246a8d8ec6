-- needs: normalized_requests, hazard_weights
-- Components of each request that names a known county and hazard.
SELECT request_id, location_key, hazard, horizon_days, w0, w1, w2, w3, bias, climate,
       greatest(0.0, least(1.0, coalesce(hist_ctx, raw_bias))) AS history,
       greatest(0.0, least(1.0, coalesce(hz_ctx, greatest(0.0, least(1.0, coalesce(hist_ctx, raw_bias)))))) AS hazard_signal
FROM (
    SELECT q.request_id, q.location_key, q.hazard, q.horizon_days,
           CAST(w.w0 AS DOUBLE) AS w0, CAST(w.w1 AS DOUBLE) AS w1, CAST(w.w2 AS DOUBLE) AS w2, CAST(w.w3 AS DOUBLE) AS w3,
           CASE q.hazard WHEN 'malaria' THEN d.bias_malaria WHEN 'cholera' THEN d.bias_cholera WHEN 'dengue' THEN d.bias_dengue WHEN 'floods' THEN d.bias_floods ELSE d.bias_drought END AS raw_bias,
           greatest(0.0, least(1.0, CASE q.hazard WHEN 'malaria' THEN d.bias_malaria WHEN 'cholera' THEN d.bias_cholera WHEN 'dengue' THEN d.bias_dengue WHEN 'floods' THEN d.bias_floods ELSE d.bias_drought END)) AS bias,
           CASE q.hazard
           WHEN 'malaria' THEN 0.40 * greatest(0.0, 1.0 - greatest(22.0 - coalesce(q.context.temperature, d.default_temperature), coalesce(q.context.temperature, d.default_temperature) - 30.0, 0.0) / 8.0) + 0.30 * greatest(0.0, 1.0 - greatest(60.0 - coalesce(q.context.humidity, d.default_humidity), coalesce(q.context.humidity, d.default_humidity) - 85.0, 0.0) / 25.0) + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - coalesce(q.context.precipitation, d.default_precipitation), coalesce(q.context.precipitation, d.default_precipitation) - 18.0, 0.0) / 16.0)
           WHEN 'cholera' THEN 0.20 * greatest(0.0, 1.0 - greatest(24.0 - coalesce(q.context.temperature, d.default_temperature), coalesce(q.context.temperature, d.default_temperature) - 32.0, 0.0) / 10.0) + 0.30 * greatest(0.0, 1.0 - greatest(65.0 - coalesce(q.context.humidity, d.default_humidity), 0.0) / 25.0) + 0.50 * greatest(0.0, 1.0 - greatest(7.0 - coalesce(q.context.precipitation, d.default_precipitation), 0.0) / 14.0)
           WHEN 'dengue' THEN 0.35 * greatest(0.0, 1.0 - greatest(24.0 - coalesce(q.context.temperature, d.default_temperature), coalesce(q.context.temperature, d.default_temperature) - 32.0, 0.0) / 10.0) + 0.35 * greatest(0.0, 1.0 - greatest(65.0 - coalesce(q.context.humidity, d.default_humidity), 0.0) / 25.0) + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - coalesce(q.context.precipitation, d.default_precipitation), coalesce(q.context.precipitation, d.default_precipitation) - 16.0, 0.0) / 16.0)
           WHEN 'floods' THEN 0.55 * greatest(0.0, 1.0 - greatest(8.0 - coalesce(q.context.precipitation, d.default_precipitation), 0.0) / 16.0) + 0.20 * greatest(0.0, 1.0 - greatest(65.0 - coalesce(q.context.humidity, d.default_humidity), 0.0) / 25.0) + 0.15 * greatest(0.0, 1.0 - greatest(4.5 - coalesce(q.context.wind_speed, d.default_wind_speed), 0.0) / 3.0) + 0.10 * greatest(0.0, 1.0 - greatest(20.0 - coalesce(q.context.temperature, d.default_temperature), coalesce(q.context.temperature, d.default_temperature) - 28.0, 0.0) / 10.0)
           ELSE 0.50 * greatest(0.0, 1.0 - greatest(coalesce(q.context.precipitation, d.default_precipitation) - 5.0, 0.0) / 10.0) + 0.25 * greatest(0.0, 1.0 - greatest(26.0 - coalesce(q.context.temperature, d.default_temperature), 0.0) / 10.0) + 0.25 * greatest(0.0, 1.0 - greatest(coalesce(q.context.humidity, d.default_humidity) - 60.0, 0.0) / 25.0) END AS climate,
           q.context.history_signal AS hist_ctx, q.context.hazard_signal AS hz_ctx
    FROM normalized_requests q
    JOIN districts d ON d.location_key = q.location_key
    JOIN hazard_weights w ON w.hazard = q.hazard
    WHERE q.location_key IS NOT NULL AND q.hazard IS NOT NULL
)
