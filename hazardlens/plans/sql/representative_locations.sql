SELECT climate_region, arg_min(location_key, ordinal) AS location_key FROM districts GROUP BY climate_region
