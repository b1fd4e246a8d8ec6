-- Normalised disaster events, one per event_id, with the severity validity flag.
SELECT DISTINCT event_id, event_date, location_key,
       lower(regexp_replace(disaster_type, '^\s+|\s+$', '', 'g')) AS disaster_type,
       severity_score, affected_population, reported_at,
       coalesce(severity_score BETWEEN 1 AND 5, false) AS valid_severity
FROM disaster_events
