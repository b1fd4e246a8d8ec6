-- needs: risk_matrix
-- This run's log rows; the run time is the latest reading's arrival, the id a SHA-256 of location, hazard, time.
SELECT sha256(r.location_key || '|' || r.hazard || '|'
              || strftime(t.run_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS prediction_id,
       r.location_key AS location, t.run_time AS created_at, r.hazard AS disease_type, r.risk_level, r.confidence,
       'hybrid' AS model_used, CAST(r.forecast_horizon_days AS INTEGER) AS forecast_horizon_days
FROM risk_matrix r CROSS JOIN (SELECT max(received_at) AS run_time FROM climate_readings) t
