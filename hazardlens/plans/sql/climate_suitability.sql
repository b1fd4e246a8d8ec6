-- needs: metric_hazard_rows
SELECT location_key, hazard, climate FROM metric_hazard_rows
