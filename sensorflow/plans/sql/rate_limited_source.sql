-- Trigger of each file when each feed admits two files per trigger, oldest first.
SELECT path AS source_file, feed, modified_at, content,
       CAST((row_number() OVER (PARTITION BY feed ORDER BY modified_at, path) - 1) // 2 AS BIGINT) AS batch_id
FROM reading_files
