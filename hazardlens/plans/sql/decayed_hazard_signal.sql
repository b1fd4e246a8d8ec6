-- needs: climate_as_of, load_disaster_events
SELECT location_key, disaster_type,
       (floor((least(1.0, sum(w * severity_score / 5.0) / greatest(1.0, sum(w) * 0.75))) * 1000 + 0.5 + 1e-9) / 1000) AS signal
FROM (
    SELECT e.location_key, e.disaster_type, e.severity_score,
           exp(CAST(-greatest(date_diff('day', e.event_date, a.as_of), 0) AS DOUBLE) / 75.0) AS w
    FROM load_disaster_events e, climate_as_of a
    WHERE e.valid_severity AND e.disaster_type IN ('flood', 'drought', 'heatwave')
      AND e.event_date >= CAST(a.as_of - INTERVAL 180 DAY AS DATE)
)
GROUP BY location_key, disaster_type
