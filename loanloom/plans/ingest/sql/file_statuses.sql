-- What would become of each file if it were taken for each dataset.
SELECT file_id, dataset, names,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN EXISTS (SELECT 1 FROM file_records r
                         WHERE r.file_id = f.file_id
                           AND (NOT r.is_sound OR len(r.cells) > len(names))) THEN 'malformed'
            WHEN list_unique(names) < len(names) OR NOT list_has_all(expected, names)
                THEN 'bad_header'
            ELSE 'loaded' END AS status
FROM named_files f
JOIN delivered_layouts USING (dataset)
LEFT JOIN file_headers USING (file_id)
