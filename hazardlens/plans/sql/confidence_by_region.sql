-- needs: risk_matrix
SELECT location_key, region_label,
       max(CASE WHEN hazard = 'malaria' THEN confidence END) AS malaria,
       max(CASE WHEN hazard = 'cholera' THEN confidence END) AS cholera,
       max(CASE WHEN hazard = 'floods' THEN confidence END) AS floods
FROM risk_matrix GROUP BY location_key, region_label
