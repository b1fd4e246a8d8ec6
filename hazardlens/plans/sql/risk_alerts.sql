-- needs: risk_matrix
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY r.score DESC, d.ordinal,
               CASE r.hazard WHEN 'malaria' THEN 1 WHEN 'cholera' THEN 2 WHEN 'floods' THEN 3
                             WHEN 'drought' THEN 4 ELSE 5 END) AS INTEGER) AS rank,
           r.location_key, r.hazard, r.score, r.risk_level, r.confidence
    FROM risk_matrix r JOIN districts d USING (location_key)
    WHERE r.risk_level <> 'low'
) WHERE rank <= 6
