-- needs: location_lookup, hazard_lookup
SELECT q.*, l.location_key,
       CASE WHEN q.place_text IS NULL THEN 'missing' WHEN l.location_key IS NULL THEN 'unknown' ELSE 'ok' END
           AS place_status,
       h.hazard
FROM (
    SELECT *,
           coalesce(nullif(regexp_replace(location, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(county, '^\s+|\s+$', '', 'g'), '')) AS place_text,
           CAST(CASE WHEN regexp_full_match(regexp_replace(horizon, '^\s+|\s+$', '', 'g'), '[0-9]+')
                     THEN greatest(coalesce(TRY_CAST(regexp_replace(horizon, '^\s+|\s+$', '', 'g') AS INTEGER), 2147483647), 1)
                     WHEN regexp_replace(horizon, '^\s+|\s+$', '', 'g') = '7 days' THEN 7 WHEN regexp_replace(horizon, '^\s+|\s+$', '', 'g') = '14 days' THEN 14
                     WHEN regexp_replace(horizon, '^\s+|\s+$', '', 'g') = '30 days' THEN 30 WHEN regexp_replace(horizon, '^\s+|\s+$', '', 'g') = '90 days' THEN 90
                     ELSE 30 END AS INTEGER) AS horizon_days
    FROM risk_requests
) q
LEFT JOIN location_lookup l ON l.nf = nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(q.place_text, '^\s+|\s+$', '', 'g')), '_', ' ', 'g'), 'county', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '')
LEFT JOIN hazard_lookup h ON h.nf = nullif(regexp_replace(regexp_replace(lower(q.disease), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '')
