-- Valid population lines with city and country lower-cased, then the first character upper-cased.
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
)
SELECT upper(left(lower(city), 1)) || substr(lower(city), 2) AS city,
       upper(left(lower(country), 1)) || substr(lower(country), 2) AS country,
       population_M, ts AS updated_at_ts, path AS source_file, line_no
FROM typed
WHERE is_object AND city IS NOT NULL AND country IS NOT NULL AND population_M IS NOT NULL
  AND time_text IS NOT NULL AND ts IS NOT NULL
