SELECT station_id, any_value(location_key) AS location_key, month, count(*) AS days_reported,
       date_diff('day', min(obs_date), max(obs_date)) + 1 - count(*) AS gap_days,
       sum(n_rows - n_readings) AS resent_rows, sum(n_readings - 1) AS corrections, sum(n_late) AS late_rows,
       CAST(sum(n_missing) AS BIGINT) AS missing_values
FROM (
    SELECT station_id, obs_date, CAST(date_trunc('month', obs_date) AS DATE) AS month,
           any_value(location_key) AS location_key, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
           count_if(epoch(received_at) > epoch(CAST(obs_date AS TIMESTAMP)) + 8 * 86400) AS n_late,
           sum(CAST(temperature IS NULL OR isnan(temperature) AS INTEGER)
               + CAST(humidity IS NULL OR isnan(humidity) AS INTEGER)
               + CAST(precipitation IS NULL OR isnan(precipitation) AS INTEGER)
               + CAST(wind_speed IS NULL OR isnan(wind_speed) AS INTEGER)) AS n_missing
    FROM climate_readings
    GROUP BY station_id, obs_date
)
GROUP BY station_id, month
