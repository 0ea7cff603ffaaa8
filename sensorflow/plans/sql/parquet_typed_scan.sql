-- The stored fact table's six fact columns.
SELECT date, country, city, celsius, fahrenheit, measured_at_ts
FROM stored_temperatures
