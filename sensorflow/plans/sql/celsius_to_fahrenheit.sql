-- Fahrenheit derived from each stored Celsius value, half-up to 2 decimals.
SELECT source_file, celsius, round(celsius * 1.8::DOUBLE + 32, 2) AS fahrenheit_from_celsius
FROM stored_temperatures
