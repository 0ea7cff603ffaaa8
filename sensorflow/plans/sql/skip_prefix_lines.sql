-- Lines of each file (split at line feeds, a ends_in_feed feed ends the last line)
-- that do not start with the XML declaration prefix.
WITH split AS (
    SELECT path, string_split(content, chr(10)) AS pieces, ends_with(content, chr(10)) AS ends_in_feed
    FROM reading_files
), lines AS (
    SELECT path, CASE WHEN ends_in_feed THEN pieces[1:len(pieces) - 1] ELSE pieces END AS l
    FROM split
), numbered AS (
    SELECT path, generate_subscripts(l, 1) - 1 AS line_no, unnest(l) AS line FROM lines
)
SELECT path AS source_file, CAST(line_no AS INTEGER) AS line_no, line
FROM numbered
WHERE NOT starts_with(line, '<?xml')
