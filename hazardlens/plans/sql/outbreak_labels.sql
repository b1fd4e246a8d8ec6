-- needs: split_months
SELECT location_key, date, split, malaria_cases,
       CAST(coalesce(malaria_cases > (SELECT median(malaria_cases) FROM split_months WHERE split = 'train'), false)
            AS INTEGER) AS label
FROM split_months
