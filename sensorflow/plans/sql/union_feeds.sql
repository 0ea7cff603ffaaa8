-- Files of the three XML feeds, duplicates kept.
SELECT path AS source_file, feed, modified_at, content
FROM reading_files
WHERE feed IN ('stream1', 'stream2', 'stream3')
