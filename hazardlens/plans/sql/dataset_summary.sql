-- needs: daily_climate, daily_health, load_disaster_events
SELECT source, count(*) AS row_count, count(DISTINCT location_key) AS distinct_locations, max(date) AS latest_date
FROM (SELECT 'climate' AS source, location_key, date FROM daily_climate
      UNION ALL SELECT 'health', location_key, date FROM daily_health
      UNION ALL SELECT 'disasters', location_key, event_date FROM load_disaster_events)
GROUP BY source
UNION ALL
SELECT 'total', count(*), count(DISTINCT location_key), max(date)
FROM (SELECT location_key, date FROM daily_climate
      UNION ALL SELECT location_key, date FROM daily_health
      UNION ALL SELECT location_key, event_date FROM load_disaster_events)
