-- needs: scored_profiles
SELECT location_key, hazard, CAST(hazard_order AS INTEGER) AS hazard_order, climate, score, risk_level, confidence,
       drivers
FROM scored_profiles
