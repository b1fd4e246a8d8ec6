-- needs: validate_emergency_reports, resolve_location_names
SELECT v.*, l.location_key FROM validate_emergency_reports v JOIN resolve_location_names l USING (report_id) WHERE v.accepted
