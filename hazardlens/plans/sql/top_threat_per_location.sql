-- needs: risk_matrix
SELECT location_key, hazard, score, risk_level, confidence, lat, lng, region_label
FROM risk_matrix
QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY score DESC,
    CASE hazard WHEN 'malaria' THEN 1 WHEN 'cholera' THEN 2 WHEN 'floods' THEN 3 WHEN 'drought' THEN 4 ELSE 5 END) = 1
