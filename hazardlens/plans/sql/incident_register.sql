-- needs: located_reports, apply_status_updates
SELECT arg_min(report_id, (created_at, report_id)) AS incident_id, location_key, emergency_type, min(created_at) AS first_at,
       max(created_at) AS last_at, count(*) AS n_reports,
       CASE max(CASE severity WHEN 'critical' THEN 3 WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END)
            WHEN 3 THEN 'critical' WHEN 2 THEN 'high' WHEN 1 THEN 'medium' ELSE 'low' END AS severity,
       max(people_affected) AS people_affected, bool_or(status <> 'resolved') AS is_open
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY location_key, emergency_type ORDER BY created_at, report_id) AS incident
    FROM (
        SELECT r.report_id, r.location_key, lower(r.emergency_type) AS emergency_type, r.created_at, r.severity, r.people_affected,
               s.status,
               CASE WHEN r.location_key IS NOT NULL AND r.created_at <= lag(r.created_at) OVER (
                        PARTITION BY r.location_key, lower(r.emergency_type) ORDER BY r.created_at, r.report_id) + INTERVAL 24 HOUR
                    THEN 0 ELSE 1 END AS opens
        FROM located_reports r JOIN apply_status_updates s USING (report_id)
    )
)
GROUP BY location_key, emergency_type, incident
