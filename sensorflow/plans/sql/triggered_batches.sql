-- 20-second micro-batch of each finished XML file by landing time.
SELECT path AS source_file, modified_at, CAST(epoch_us(modified_at) // 20000000 AS BIGINT) AS batch_id
FROM reading_files
WHERE ends_with(path, '.xml')
