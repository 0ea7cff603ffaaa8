-- Finished XML files: the path ends in .xml.
SELECT path AS source_file, feed, modified_at
FROM reading_files
WHERE ends_with(path, '.xml')
