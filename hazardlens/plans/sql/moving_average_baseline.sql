-- needs: fill_forward_backward
SELECT location_key, date, malaria_cases AS actual,
       CASE WHEN count(malaria_cases) OVER prev = 12 THEN avg(malaria_cases) OVER prev
            ELSE avg(malaria_cases) OVER (PARTITION BY location_key) END AS prediction
FROM fill_forward_backward
WINDOW prev AS (PARTITION BY location_key ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
