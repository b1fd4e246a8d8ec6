-- Normal form of a hazard name -> hazard key: aliases first, then the hazard keys.
SELECT nf, hazard FROM (
    SELECT nullif(regexp_replace(regexp_replace(lower(alias), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS nf, key AS hazard, 1 AS priority FROM place_aliases WHERE kind = 'hazard'
    UNION ALL SELECT h, h, 2 FROM (VALUES ('malaria'), ('cholera'), ('dengue'), ('floods'), ('drought')) AS t(h)
)
WHERE nf IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nf ORDER BY priority, hazard) = 1
