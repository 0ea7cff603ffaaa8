-- Stored facts with date recomputed as the UTC calendar day of the reading.
SELECT strftime(measured_at_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       country, city, celsius, fahrenheit, measured_at_ts, batch_id, source_file, position
FROM stored_temperatures
