-- needs: daily_climate, daily_health, load_disaster_events
-- Unrounded dashboard month series over the climate table's month range, zero-filled.
SELECT s.month,
       coalesce(c.temperature, 0.0) AS temperature, coalesce(c.rainfall, 0.0) AS rainfall,
       CAST(coalesce(h.malaria, 0) AS BIGINT) AS malaria, CAST(coalesce(h.cholera, 0) AS BIGINT) AS cholera,
       CAST(coalesce(h.dengue, 0) AS BIGINT) AS dengue, CAST(coalesce(h.diarrheal, 0) AS BIGINT) AS diarrheal,
       coalesce(e.flood_severity, 0.0) AS flood_severity, coalesce(e.drought_severity, 0.0) AS drought_severity
FROM (SELECT CAST(unnest(generate_series(min(date_trunc('month', date)), max(date_trunc('month', date)),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM daily_climate) s
LEFT JOIN (SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(temperature) AS temperature,
                  avg(precipitation) AS rainfall FROM daily_climate GROUP BY 1) c USING (month)
LEFT JOIN (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(malaria_cases) AS malaria,
                  sum(cholera_cases) AS cholera, sum(dengue_cases) AS dengue, sum(diarrheal_cases) AS diarrheal
           FROM daily_health GROUP BY 1) h USING (month)
LEFT JOIN (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
                  sum(CASE WHEN disaster_type = 'flood' THEN severity_score END) AS flood_severity,
                  sum(CASE WHEN disaster_type = 'drought' THEN severity_score END) AS drought_severity
           FROM load_disaster_events WHERE valid_severity AND disaster_type IN ('flood', 'drought')
           GROUP BY 1) e USING (month)
