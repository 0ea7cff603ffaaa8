-- Each population line's fields as JSON types give them, with the first error code.
WITH doc AS (
    SELECT path, line_no, j AS line, coalesce(json_type(j) = 'OBJECT', false) AS is_object
    FROM (SELECT path, line_no, CASE WHEN json_valid(line) THEN line END AS j FROM population_lines)
), fields AS (
    SELECT path, line_no, is_object,
           CASE WHEN is_object AND json_type(line, '$.city') = 'VARCHAR' THEN line ->> '$.city' END AS city,
           CASE WHEN is_object AND json_type(line, '$.country') = 'VARCHAR' THEN line ->> '$.country' END AS country,
           CASE WHEN is_object AND json_type(line, '$.population_M') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(line -> '$.population_M' AS DOUBLE) END AS population_M,
           CASE WHEN is_object AND json_type(line, '$.updated_at_ts') = 'VARCHAR'
                THEN line ->> '$.updated_at_ts' END AS time_text
    FROM doc
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S')) END AS ts
    FROM fields
), checked AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN city IS NULL OR country IS NULL OR population_M IS NULL OR time_text IS NULL THEN 'missing_field'
                WHEN ts IS NULL THEN 'bad_timestamp' END AS error
    FROM typed
)
SELECT path AS source_file, line_no, error, city, country, population_M, time_text,
       CASE WHEN error IS NULL THEN ts END AS updated_at_ts
FROM checked
