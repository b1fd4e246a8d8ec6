-- One value per county, day and measure: the newest document of each point, then the mean over the points.
SELECT location_key, date, measure, avg(CASE WHEN NOT isnan(value) THEN value END) AS value
FROM (
    SELECT location_key, strptime(day, '%Y%m%d')::DATE AS date, measure, nullif(param[code][day], -999) AS value
    FROM (
        SELECT location_key, lat, lng, day, arg_max(properties.parameter, (fetched_at, doc_id)) AS param
        FROM (SELECT *, unnest(list_distinct(flatten(list_transform(['T2M', 'RH2M', 'PRECTOTCORR', 'WS2M'],
                     lambda c: coalesce(map_keys(properties.parameter[c]), []))))) AS day
              FROM climate_docs WHERE properties.parameter IS NOT NULL)
        GROUP BY location_key, lat, lng, day
    ) CROSS JOIN (VALUES ('T2M', 'temperature'), ('RH2M', 'humidity'), ('PRECTOTCORR', 'precipitation'), ('WS2M', 'wind_speed')) t(code, measure)
)
GROUP BY location_key, date, measure
