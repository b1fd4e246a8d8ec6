-- needs: apply_status_updates
SELECT count(*) AS total, count_if(status <> 'resolved') AS unresolved, count_if(status = 'new') AS new,
       count_if(status IN ('in_progress', 'acknowledged')) AS in_progress, count_if(status = 'resolved') AS resolved,
       count_if(severity = 'critical' AND status <> 'resolved') AS unresolved_critical
FROM apply_status_updates
