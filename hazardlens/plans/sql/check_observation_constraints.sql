SELECT DISTINCT table_name, row_id, rule FROM (
    SELECT 'climate_readings' AS table_name, d.reading_id AS row_id, 'duplicate_key' AS rule
    FROM (SELECT DISTINCT * FROM climate_readings) d
    JOIN (SELECT station_id, obs_date FROM (SELECT DISTINCT * FROM climate_readings)
          GROUP BY station_id, obs_date HAVING count(*) >= 2) k USING (station_id, obs_date)
    UNION ALL
    SELECT 'case_reports', record_id, 'duplicate_record' FROM case_reports GROUP BY record_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'case_reports', record_id, 'negative_count' FROM case_reports
    WHERE cases < 0 OR deaths < 0 OR hospitalizations < 0
)
