-- needs: scored_requests
SELECT request_id, location_key, hazard, horizon_days, bias, climate, history, hazard_signal, score, risk_level,
       confidence, drivers
FROM scored_requests
