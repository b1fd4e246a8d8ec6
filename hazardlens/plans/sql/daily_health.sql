-- One wide row per county and day from de-duplicated, non-negative facility reports.
SELECT location_key, report_date AS date,
       CAST(sum(cases) AS BIGINT) AS cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(hospitalizations), 0) AS BIGINT) AS hospitalizations,
       CAST(sum(CASE WHEN d = 'malaria' THEN cases ELSE 0 END) AS BIGINT) AS malaria_cases,
       CAST(sum(CASE WHEN d = 'cholera' THEN cases ELSE 0 END) AS BIGINT) AS cholera_cases,
       CAST(sum(CASE WHEN d = 'dengue' THEN cases ELSE 0 END) AS BIGINT) AS dengue_cases,
       CAST(sum(CASE WHEN d = 'diarrheal' THEN cases ELSE 0 END) AS BIGINT) AS diarrheal_cases
FROM (
    SELECT DISTINCT record_id, location_key, report_date,
           lower(regexp_replace(disease, '^\s+|\s+$', '', 'g')) AS d, cases, deaths, hospitalizations
    FROM case_reports
    WHERE cases >= 0
)
GROUP BY location_key, report_date
