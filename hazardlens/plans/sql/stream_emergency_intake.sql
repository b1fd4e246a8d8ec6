-- needs: validate_emergency_reports
SELECT * FROM validate_emergency_reports
