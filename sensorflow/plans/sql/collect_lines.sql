-- Kept lines of each file as an ordered list, for files with at least one.
WITH split AS (
    SELECT path, string_split(content, chr(10)) AS pieces, ends_with(content, chr(10)) AS ends_in_feed
    FROM reading_files
), kept AS (
    SELECT path,
           list_filter(CASE WHEN ends_in_feed THEN pieces[1:len(pieces) - 1] ELSE pieces END,
                       lambda x: NOT starts_with(x, '<?xml')) AS l
    FROM split
)
SELECT path AS source_file, l AS lines FROM kept WHERE len(l) > 0
