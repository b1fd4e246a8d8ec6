-- needs: apply_status_updates
SELECT report_id, status, admin_notes, reviewed_at, updated_at FROM apply_status_updates
