-- The records of the sound files, each as a map from column name to text.
SELECT file_id, dataset,
       map(names, [if(list_contains(markers, cell), NULL, cell)
                   FOR cell IN list_resize(cells, len(names))]) AS cell
FROM (SELECT *, (SELECT list(marker) FROM missing_markers) AS markers FROM file_statuses)
JOIN file_records USING (file_id)
WHERE status = 'loaded' AND record_no > 1
