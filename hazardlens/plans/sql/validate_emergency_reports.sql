-- Validated submissions: trimmed text, every error listed in order, defaults applied.
SELECT report_id, len(errors) = 0 AS accepted, errors,
       CASE WHEN coalesce(reporter_name = '', true) THEN 'Anonymous Community Member' ELSE reporter_name END
           AS reporter_name,
       county, emergency_type,
       CASE WHEN severity = '' THEN 'medium' ELSE severity END AS severity,
       description,
       CASE WHEN coalesce(pa = '', true) THEN CAST(0 AS BIGINT)
            WHEN is_int THEN greatest(TRY_CAST(pa AS BIGINT), CAST(0 AS BIGINT)) END AS people_affected,
       'new' AS status, submitted_at AS created_at
FROM (
    SELECT *,
           list_filter([CASE WHEN coalesce(county = '', true) THEN 'county' END,
                        CASE WHEN coalesce(emergency_type = '', true) THEN 'emergency_type' END,
                        CASE WHEN coalesce(description = '', true) THEN 'description' END,
                        CASE WHEN NOT coalesce(pa = '', true) AND NOT coalesce(is_int, false)
                             THEN 'people_affected' END], lambda e: e IS NOT NULL) AS errors
    FROM (
        SELECT report_id, submitted_at,
               regexp_replace(reporter_name, '^\s+|\s+$', '', 'g') AS reporter_name, regexp_replace(county, '^\s+|\s+$', '', 'g') AS county,
               regexp_replace(emergency_type, '^\s+|\s+$', '', 'g') AS emergency_type, regexp_replace(severity, '^\s+|\s+$', '', 'g') AS severity,
               regexp_replace(description, '^\s+|\s+$', '', 'g') AS description, regexp_replace(people_affected, '^\s+|\s+$', '', 'g') AS pa,
               regexp_full_match(regexp_replace(people_affected, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
                   AND TRY_CAST(regexp_replace(people_affected, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL AS is_int
        FROM emergency_reports
    )
)
