WITH candidates AS (
    SELECT file_id, dataset, names, expected, unnest(list_distinct(names || expected)) AS column_name
    FROM chosen_files JOIN file_headers USING (file_id) JOIN delivered_layouts USING (dataset)
    WHERE is_sound
), placed AS (
    SELECT *, list_position(names, column_name)::INT AS position,
           unnest(['unknown', 'repeated', 'missing', 'moved']) AS issue
    FROM candidates
)
SELECT file_id, column_name, issue, dataset, position
FROM placed
WHERE CASE issue WHEN 'unknown' THEN NOT list_contains(expected, column_name)
                 WHEN 'repeated' THEN len([name FOR name IN names IF name = column_name]) > 1
                 WHEN 'missing' THEN position IS NULL
                 WHEN 'moved' THEN position <> list_position(expected, column_name) END
