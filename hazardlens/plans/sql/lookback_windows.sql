-- needs: fill_forward_backward
SELECT location_key, date, x, y FROM (
    SELECT location_key, date,
           flatten(list([temperature, humidity, precipitation, wind_speed]) OVER (
               PARTITION BY location_key ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) AS x,
           count(*) OVER (PARTITION BY location_key ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS n_prev,
           malaria_cases AS y
    FROM fill_forward_backward
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND precipitation IS NOT NULL
      AND wind_speed IS NOT NULL AND malaria_cases IS NOT NULL
) WHERE n_prev = 12
