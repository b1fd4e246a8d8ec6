-- needs: apply_status_updates
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY
               CASE status WHEN 'new' THEN 0 WHEN 'acknowledged' THEN 1 WHEN 'in_progress' THEN 2
                           WHEN 'resolved' THEN 3 ELSE 4 END,
               CASE severity WHEN 'critical' THEN 3 WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END DESC,
               created_at DESC, report_id DESC) AS INTEGER) AS rank,
           report_id, status, severity, created_at
    FROM apply_status_updates
) WHERE rank <= 20
