-- Celsius derived from each stored Fahrenheit value, half-up to 2 decimals.
SELECT source_file, fahrenheit, round((fahrenheit - 32) / 1.8::DOUBLE, 2) AS celsius_from_fahrenheit
FROM stored_temperatures
