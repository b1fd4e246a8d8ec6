-- needs: monthly_county_series
SELECT 'temperature' AS col_a, 'temperature' AS col_b, CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) >= 2 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) > 0 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) > 0 THEN covar_pop(CAST(temperature AS DOUBLE), CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) / (stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) * stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'temperature' AS col_a, 'humidity' AS col_b, CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) >= 2 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) > 0 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) > 0 THEN covar_pop(CAST(temperature AS DOUBLE), CAST(humidity AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) / (stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) * stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'temperature' AS col_a, 'precipitation' AS col_b, CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL) >= 2 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL) > 0 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL) > 0 THEN covar_pop(CAST(temperature AS DOUBLE), CAST(precipitation AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL) / (stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL) * stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'temperature' AS col_a, 'wind_speed' AS col_b, CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL) >= 2 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL) > 0 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL) > 0 THEN covar_pop(CAST(temperature AS DOUBLE), CAST(wind_speed AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL) / (stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL) * stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'temperature' AS col_a, 'malaria_cases' AS col_b, CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND malaria_cases IS NOT NULL) >= 2 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND malaria_cases IS NOT NULL) > 0 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND malaria_cases IS NOT NULL) > 0 THEN covar_pop(CAST(temperature AS DOUBLE), CAST(malaria_cases AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND malaria_cases IS NOT NULL) / (stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND malaria_cases IS NOT NULL) * stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND malaria_cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'temperature' AS col_a, 'cases' AS col_b, CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND cases IS NOT NULL) >= 2 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND cases IS NOT NULL) > 0 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND cases IS NOT NULL) > 0 THEN covar_pop(CAST(temperature AS DOUBLE), CAST(cases AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND cases IS NOT NULL) / (stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND cases IS NOT NULL) * stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE temperature IS NOT NULL AND cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'humidity' AS col_a, 'temperature' AS col_b, CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) >= 2 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) > 0 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) > 0 THEN covar_pop(CAST(humidity AS DOUBLE), CAST(temperature AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) / (stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) * stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'humidity' AS col_a, 'humidity' AS col_b, CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) >= 2 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) > 0 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) > 0 THEN covar_pop(CAST(humidity AS DOUBLE), CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) / (stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) * stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'humidity' AS col_a, 'precipitation' AS col_b, CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND precipitation IS NOT NULL) >= 2 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND precipitation IS NOT NULL) > 0 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND precipitation IS NOT NULL) > 0 THEN covar_pop(CAST(humidity AS DOUBLE), CAST(precipitation AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND precipitation IS NOT NULL) / (stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND precipitation IS NOT NULL) * stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND precipitation IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'humidity' AS col_a, 'wind_speed' AS col_b, CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL) >= 2 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL) > 0 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL) > 0 THEN covar_pop(CAST(humidity AS DOUBLE), CAST(wind_speed AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL) / (stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL) * stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'humidity' AS col_a, 'malaria_cases' AS col_b, CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND malaria_cases IS NOT NULL) >= 2 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND malaria_cases IS NOT NULL) > 0 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND malaria_cases IS NOT NULL) > 0 THEN covar_pop(CAST(humidity AS DOUBLE), CAST(malaria_cases AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND malaria_cases IS NOT NULL) / (stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND malaria_cases IS NOT NULL) * stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND malaria_cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'humidity' AS col_a, 'cases' AS col_b, CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND cases IS NOT NULL) >= 2 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND cases IS NOT NULL) > 0 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND cases IS NOT NULL) > 0 THEN covar_pop(CAST(humidity AS DOUBLE), CAST(cases AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND cases IS NOT NULL) / (stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND cases IS NOT NULL) * stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE humidity IS NOT NULL AND cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'precipitation' AS col_a, 'temperature' AS col_b, CASE WHEN count(*) FILTER (WHERE precipitation IS NOT NULL AND temperature IS NOT NULL) >= 2 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND temperature IS NOT NULL) > 0 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND temperature IS NOT NULL) > 0 THEN covar_pop(CAST(precipitation AS DOUBLE), CAST(temperature AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND temperature IS NOT NULL) / (stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND temperature IS NOT NULL) * stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND temperature IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'precipitation' AS col_a, 'humidity' AS col_b, CASE WHEN count(*) FILTER (WHERE precipitation IS NOT NULL AND humidity IS NOT NULL) >= 2 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND humidity IS NOT NULL) > 0 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND humidity IS NOT NULL) > 0 THEN covar_pop(CAST(precipitation AS DOUBLE), CAST(humidity AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND humidity IS NOT NULL) / (stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND humidity IS NOT NULL) * stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND humidity IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'precipitation' AS col_a, 'precipitation' AS col_b, CASE WHEN count(*) FILTER (WHERE precipitation IS NOT NULL AND precipitation IS NOT NULL) >= 2 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND precipitation IS NOT NULL) > 0 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND precipitation IS NOT NULL) > 0 THEN covar_pop(CAST(precipitation AS DOUBLE), CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND precipitation IS NOT NULL) / (stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND precipitation IS NOT NULL) * stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND precipitation IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'precipitation' AS col_a, 'wind_speed' AS col_b, CASE WHEN count(*) FILTER (WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL) >= 2 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL) > 0 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL) > 0 THEN covar_pop(CAST(precipitation AS DOUBLE), CAST(wind_speed AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL) / (stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL) * stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'precipitation' AS col_a, 'malaria_cases' AS col_b, CASE WHEN count(*) FILTER (WHERE precipitation IS NOT NULL AND malaria_cases IS NOT NULL) >= 2 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND malaria_cases IS NOT NULL) > 0 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND malaria_cases IS NOT NULL) > 0 THEN covar_pop(CAST(precipitation AS DOUBLE), CAST(malaria_cases AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND malaria_cases IS NOT NULL) / (stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND malaria_cases IS NOT NULL) * stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND malaria_cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'precipitation' AS col_a, 'cases' AS col_b, CASE WHEN count(*) FILTER (WHERE precipitation IS NOT NULL AND cases IS NOT NULL) >= 2 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND cases IS NOT NULL) > 0 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND cases IS NOT NULL) > 0 THEN covar_pop(CAST(precipitation AS DOUBLE), CAST(cases AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND cases IS NOT NULL) / (stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND cases IS NOT NULL) * stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE precipitation IS NOT NULL AND cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'wind_speed' AS col_a, 'temperature' AS col_b, CASE WHEN count(*) FILTER (WHERE wind_speed IS NOT NULL AND temperature IS NOT NULL) >= 2 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND temperature IS NOT NULL) > 0 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND temperature IS NOT NULL) > 0 THEN covar_pop(CAST(wind_speed AS DOUBLE), CAST(temperature AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND temperature IS NOT NULL) / (stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND temperature IS NOT NULL) * stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND temperature IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'wind_speed' AS col_a, 'humidity' AS col_b, CASE WHEN count(*) FILTER (WHERE wind_speed IS NOT NULL AND humidity IS NOT NULL) >= 2 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND humidity IS NOT NULL) > 0 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND humidity IS NOT NULL) > 0 THEN covar_pop(CAST(wind_speed AS DOUBLE), CAST(humidity AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND humidity IS NOT NULL) / (stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND humidity IS NOT NULL) * stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND humidity IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'wind_speed' AS col_a, 'precipitation' AS col_b, CASE WHEN count(*) FILTER (WHERE wind_speed IS NOT NULL AND precipitation IS NOT NULL) >= 2 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND precipitation IS NOT NULL) > 0 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND precipitation IS NOT NULL) > 0 THEN covar_pop(CAST(wind_speed AS DOUBLE), CAST(precipitation AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND precipitation IS NOT NULL) / (stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND precipitation IS NOT NULL) * stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND precipitation IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'wind_speed' AS col_a, 'wind_speed' AS col_b, CASE WHEN count(*) FILTER (WHERE wind_speed IS NOT NULL AND wind_speed IS NOT NULL) >= 2 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND wind_speed IS NOT NULL) > 0 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND wind_speed IS NOT NULL) > 0 THEN covar_pop(CAST(wind_speed AS DOUBLE), CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND wind_speed IS NOT NULL) / (stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND wind_speed IS NOT NULL) * stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND wind_speed IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'wind_speed' AS col_a, 'malaria_cases' AS col_b, CASE WHEN count(*) FILTER (WHERE wind_speed IS NOT NULL AND malaria_cases IS NOT NULL) >= 2 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND malaria_cases IS NOT NULL) > 0 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND malaria_cases IS NOT NULL) > 0 THEN covar_pop(CAST(wind_speed AS DOUBLE), CAST(malaria_cases AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND malaria_cases IS NOT NULL) / (stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND malaria_cases IS NOT NULL) * stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND malaria_cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'wind_speed' AS col_a, 'cases' AS col_b, CASE WHEN count(*) FILTER (WHERE wind_speed IS NOT NULL AND cases IS NOT NULL) >= 2 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND cases IS NOT NULL) > 0 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND cases IS NOT NULL) > 0 THEN covar_pop(CAST(wind_speed AS DOUBLE), CAST(cases AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND cases IS NOT NULL) / (stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND cases IS NOT NULL) * stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE wind_speed IS NOT NULL AND cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'malaria_cases' AS col_a, 'temperature' AS col_b, CASE WHEN count(*) FILTER (WHERE malaria_cases IS NOT NULL AND temperature IS NOT NULL) >= 2 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND temperature IS NOT NULL) > 0 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND temperature IS NOT NULL) > 0 THEN covar_pop(CAST(malaria_cases AS DOUBLE), CAST(temperature AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND temperature IS NOT NULL) / (stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND temperature IS NOT NULL) * stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND temperature IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'malaria_cases' AS col_a, 'humidity' AS col_b, CASE WHEN count(*) FILTER (WHERE malaria_cases IS NOT NULL AND humidity IS NOT NULL) >= 2 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND humidity IS NOT NULL) > 0 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND humidity IS NOT NULL) > 0 THEN covar_pop(CAST(malaria_cases AS DOUBLE), CAST(humidity AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND humidity IS NOT NULL) / (stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND humidity IS NOT NULL) * stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND humidity IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'malaria_cases' AS col_a, 'precipitation' AS col_b, CASE WHEN count(*) FILTER (WHERE malaria_cases IS NOT NULL AND precipitation IS NOT NULL) >= 2 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND precipitation IS NOT NULL) > 0 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND precipitation IS NOT NULL) > 0 THEN covar_pop(CAST(malaria_cases AS DOUBLE), CAST(precipitation AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND precipitation IS NOT NULL) / (stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND precipitation IS NOT NULL) * stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND precipitation IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'malaria_cases' AS col_a, 'wind_speed' AS col_b, CASE WHEN count(*) FILTER (WHERE malaria_cases IS NOT NULL AND wind_speed IS NOT NULL) >= 2 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND wind_speed IS NOT NULL) > 0 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND wind_speed IS NOT NULL) > 0 THEN covar_pop(CAST(malaria_cases AS DOUBLE), CAST(wind_speed AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND wind_speed IS NOT NULL) / (stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND wind_speed IS NOT NULL) * stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND wind_speed IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'malaria_cases' AS col_a, 'malaria_cases' AS col_b, CASE WHEN count(*) FILTER (WHERE malaria_cases IS NOT NULL AND malaria_cases IS NOT NULL) >= 2 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND malaria_cases IS NOT NULL) > 0 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND malaria_cases IS NOT NULL) > 0 THEN covar_pop(CAST(malaria_cases AS DOUBLE), CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND malaria_cases IS NOT NULL) / (stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND malaria_cases IS NOT NULL) * stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND malaria_cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'malaria_cases' AS col_a, 'cases' AS col_b, CASE WHEN count(*) FILTER (WHERE malaria_cases IS NOT NULL AND cases IS NOT NULL) >= 2 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND cases IS NOT NULL) > 0 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND cases IS NOT NULL) > 0 THEN covar_pop(CAST(malaria_cases AS DOUBLE), CAST(cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND cases IS NOT NULL) / (stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND cases IS NOT NULL) * stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE malaria_cases IS NOT NULL AND cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'cases' AS col_a, 'temperature' AS col_b, CASE WHEN count(*) FILTER (WHERE cases IS NOT NULL AND temperature IS NOT NULL) >= 2 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND temperature IS NOT NULL) > 0 AND stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND temperature IS NOT NULL) > 0 THEN covar_pop(CAST(cases AS DOUBLE), CAST(temperature AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND temperature IS NOT NULL) / (stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND temperature IS NOT NULL) * stddev_pop(CAST(temperature AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND temperature IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'cases' AS col_a, 'humidity' AS col_b, CASE WHEN count(*) FILTER (WHERE cases IS NOT NULL AND humidity IS NOT NULL) >= 2 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND humidity IS NOT NULL) > 0 AND stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND humidity IS NOT NULL) > 0 THEN covar_pop(CAST(cases AS DOUBLE), CAST(humidity AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND humidity IS NOT NULL) / (stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND humidity IS NOT NULL) * stddev_pop(CAST(humidity AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND humidity IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'cases' AS col_a, 'precipitation' AS col_b, CASE WHEN count(*) FILTER (WHERE cases IS NOT NULL AND precipitation IS NOT NULL) >= 2 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND precipitation IS NOT NULL) > 0 AND stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND precipitation IS NOT NULL) > 0 THEN covar_pop(CAST(cases AS DOUBLE), CAST(precipitation AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND precipitation IS NOT NULL) / (stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND precipitation IS NOT NULL) * stddev_pop(CAST(precipitation AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND precipitation IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'cases' AS col_a, 'wind_speed' AS col_b, CASE WHEN count(*) FILTER (WHERE cases IS NOT NULL AND wind_speed IS NOT NULL) >= 2 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND wind_speed IS NOT NULL) > 0 AND stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND wind_speed IS NOT NULL) > 0 THEN covar_pop(CAST(cases AS DOUBLE), CAST(wind_speed AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND wind_speed IS NOT NULL) / (stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND wind_speed IS NOT NULL) * stddev_pop(CAST(wind_speed AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND wind_speed IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'cases' AS col_a, 'malaria_cases' AS col_b, CASE WHEN count(*) FILTER (WHERE cases IS NOT NULL AND malaria_cases IS NOT NULL) >= 2 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND malaria_cases IS NOT NULL) > 0 AND stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND malaria_cases IS NOT NULL) > 0 THEN covar_pop(CAST(cases AS DOUBLE), CAST(malaria_cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND malaria_cases IS NOT NULL) / (stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND malaria_cases IS NOT NULL) * stddev_pop(CAST(malaria_cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND malaria_cases IS NOT NULL)) END AS r FROM monthly_county_series
UNION ALL
SELECT 'cases' AS col_a, 'cases' AS col_b, CASE WHEN count(*) FILTER (WHERE cases IS NOT NULL AND cases IS NOT NULL) >= 2 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND cases IS NOT NULL) > 0 AND stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND cases IS NOT NULL) > 0 THEN covar_pop(CAST(cases AS DOUBLE), CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND cases IS NOT NULL) / (stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND cases IS NOT NULL) * stddev_pop(CAST(cases AS DOUBLE)) FILTER (WHERE cases IS NOT NULL AND cases IS NOT NULL)) END AS r FROM monthly_county_series
