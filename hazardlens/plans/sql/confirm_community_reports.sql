-- needs: located_reports, load_disaster_events
SELECT r.report_id, r.location_key, lower(r.emergency_type) AS emergency_type, count(e.event_id) AS n_events,
       arg_min(e.event_id, (abs(e.event_date - CAST(r.created_at AS DATE)), e.event_date, e.event_id)) AS event_id,
       CAST(arg_min(e.event_date - CAST(r.created_at AS DATE),
                    (abs(e.event_date - CAST(r.created_at AS DATE)), e.event_date, e.event_id)) AS INTEGER) AS days_apart,
       arg_min(epoch_us(e.reported_at) - epoch_us(r.created_at),
               (abs(e.event_date - CAST(r.created_at AS DATE)), e.event_date, e.event_id)) / 3600000000.0 AS hours_ahead
FROM located_reports r
LEFT JOIN load_disaster_events e
    ON e.location_key = r.location_key AND e.disaster_type = lower(r.emergency_type)
    AND abs(e.event_date - CAST(r.created_at AS DATE)) <= 14
WHERE lower(r.emergency_type) IN ('flood', 'drought', 'landslide')
GROUP BY ALL
