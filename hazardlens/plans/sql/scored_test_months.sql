-- needs: outbreak_labels, fill_forward_backward
SELECT location_key, date, split, label, probability,
       CAST(coalesce(probability >= 0.5, false) AS INTEGER) AS prediction
FROM (
    SELECT l.location_key, l.date, l.split, l.label,
           CASE WHEN f.temperature IS NULL OR f.humidity IS NULL OR f.precipitation IS NULL THEN NULL ELSE
               0.40 * greatest(0.0, 1.0 - greatest(22.0 - f.temperature, f.temperature - 30.0, 0.0) / 8.0)
             + 0.30 * greatest(0.0, 1.0 - greatest(60.0 - f.humidity, f.humidity - 85.0, 0.0) / 25.0)
             + 0.30 * greatest(0.0, 1.0 - greatest(4.0 - f.precipitation, f.precipitation - 18.0, 0.0) / 16.0)
           END AS probability
    FROM outbreak_labels l JOIN fill_forward_backward f USING (location_key, date)
)
