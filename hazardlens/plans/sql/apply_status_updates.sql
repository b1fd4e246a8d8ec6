-- needs: validate_emergency_reports
SELECT r.report_id, coalesce(l.status, 'new') AS status, coalesce(n.admin_notes, '') AS admin_notes, r.severity,
       r.county, r.created_at, l.updated_at AS reviewed_at, coalesce(l.updated_at, r.created_at) AS updated_at
FROM (SELECT * FROM validate_emergency_reports WHERE accepted) r
LEFT JOIN (SELECT report_id, status, updated_at FROM report_updates
           WHERE status IN ('new', 'acknowledged', 'in_progress', 'resolved')
           QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC, update_id DESC) = 1) l
    USING (report_id)
LEFT JOIN (SELECT report_id, admin_notes FROM report_updates
           WHERE status IN ('new', 'acknowledged', 'in_progress', 'resolved') AND admin_notes IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC, update_id DESC) = 1) n
    USING (report_id)
