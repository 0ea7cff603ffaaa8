-- Each file's landing time in UTC as yyyyMMddHHmmss_SSS, milliseconds truncated.
SELECT path AS source_file, modified_at,
       strftime(modified_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '_' ||
       lpad(CAST((epoch_us(modified_at) // 1000) % 1000 AS VARCHAR), 3, '0') AS label
FROM reading_files
