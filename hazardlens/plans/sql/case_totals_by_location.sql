-- needs: daily_health
SELECT location_key, CAST(sum(cases) AS BIGINT) AS total_cases FROM daily_health GROUP BY location_key
