-- Each file's declaration-free text cut before every <data>, blank pieces dropped.
SELECT path AS source_file,
       list_filter(string_split(replace(regexp_replace(content, '(?s)<\?xml.*?\?>', '', 'g'),
                                        '<data>', chr(1) || '<data>'), chr(1)),
                   lambda x: regexp_matches(x, '[^ \t\n\x0B\f\r]')) AS fragments
FROM reading_files
