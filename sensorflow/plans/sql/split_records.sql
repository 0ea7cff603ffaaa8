-- One row per non-blank piece of each file's declaration-free text cut before every <data>.
WITH pieces AS (
    SELECT path,
           list_filter(string_split(replace(regexp_replace(content, '(?s)<\?xml.*?\?>', '', 'g'),
                                            '<data>', chr(1) || '<data>'), chr(1)),
                       lambda x: regexp_matches(x, '[^ \t\n\x0B\f\r]')) AS p
    FROM reading_files
)
SELECT path AS source_file, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position, unnest(p) AS record
FROM pieces
