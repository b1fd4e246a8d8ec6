SELECT DISTINCT record_id, location_key, report_date, lower(regexp_replace(disease, '^\s+|\s+$', '', 'g')) AS disease, cases, received_at
FROM case_reports WHERE cases >= 0
