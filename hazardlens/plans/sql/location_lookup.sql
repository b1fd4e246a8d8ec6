-- Normal form of a place name -> county key: aliases first, then keys, then county labels.
SELECT nf, location_key FROM (
    SELECT nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')), '_', ' ', 'g'), 'county', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS nf, key AS location_key, 1 AS priority FROM place_aliases WHERE kind = 'location'
    UNION ALL SELECT nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(location_key, '^\s+|\s+$', '', 'g')), '_', ' ', 'g'), 'county', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), ''), location_key, 2 FROM districts
    UNION ALL SELECT nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(county_label, '^\s+|\s+$', '', 'g')), '_', ' ', 'g'), 'county', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), ''), location_key, 3 FROM districts
)
WHERE nf IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nf ORDER BY priority, location_key) = 1
