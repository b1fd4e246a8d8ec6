-- needs: location_lookup
SELECT r.report_id, r.county, l.location_key
FROM emergency_reports r LEFT JOIN location_lookup l ON l.nf = nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(r.county, '^\s+|\s+$', '', 'g')), '_', ' ', 'g'), 'county', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '')
