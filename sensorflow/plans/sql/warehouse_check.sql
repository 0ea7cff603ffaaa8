-- Row count of the stored fact table.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM stored_temperatures
