-- needs: daily_health
SELECT 'malaria' AS disease, CAST(coalesce(sum(malaria_cases), 0) AS BIGINT) AS total FROM daily_health
UNION ALL SELECT 'cholera', CAST(coalesce(sum(cholera_cases), 0) AS BIGINT) FROM daily_health
UNION ALL SELECT 'dengue', CAST(coalesce(sum(dengue_cases), 0) AS BIGINT) FROM daily_health
UNION ALL SELECT 'diarrheal', CAST(coalesce(sum(diarrheal_cases), 0) AS BIGINT) FROM daily_health
