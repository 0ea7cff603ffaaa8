-- Each file's kept lines joined by spaces and cut before every <data>, blank pieces dropped.
WITH split AS (
    SELECT path, string_split(content, chr(10)) AS pieces, ends_with(content, chr(10)) AS ends_in_feed
    FROM reading_files
), kept AS (
    SELECT path,
           list_filter(CASE WHEN ends_in_feed THEN pieces[1:len(pieces) - 1] ELSE pieces END,
                       lambda x: NOT starts_with(x, '<?xml')) AS l
    FROM split
)
SELECT path AS source_file,
       list_filter(string_split(replace(list_aggr(l, 'string_agg', ' '), '<data>', chr(1) || '<data>'), chr(1)),
                   lambda x: regexp_matches(x, '[^ \t\n\x0B\f\r]')) AS records
FROM kept
WHERE len(l) > 0
