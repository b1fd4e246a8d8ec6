-- The latest day of the daily climate table.
SELECT max(obs_date) AS as_of FROM climate_readings
