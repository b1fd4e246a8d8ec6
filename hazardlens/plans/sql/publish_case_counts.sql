SELECT location_key, CAST(date_trunc('month', report_date) AS DATE) AS month, disease,
       CAST(CASE WHEN sum(cases) >= 5 THEN sum(cases) END AS BIGINT) AS cases,
       CAST(CASE WHEN sum(deaths) >= 5 THEN sum(deaths) END AS BIGINT) AS deaths,
       CAST(CASE WHEN sum(hospitalizations) >= 5 THEN sum(hospitalizations) END AS BIGINT) AS hospitalizations
FROM (SELECT DISTINCT record_id, location_key, report_date, cases, deaths, hospitalizations,
             lower(regexp_replace(disease, '^\s+|\s+$', '', 'g')) AS disease
      FROM case_reports WHERE cases >= 0)
GROUP BY location_key, date_trunc('month', report_date), disease
