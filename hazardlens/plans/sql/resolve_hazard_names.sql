-- needs: hazard_lookup
SELECT q.request_id, q.disease, h.hazard
FROM risk_requests q LEFT JOIN hazard_lookup h ON h.nf = nullif(regexp_replace(regexp_replace(lower(q.disease), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '')
