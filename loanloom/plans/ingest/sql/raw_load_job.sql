SELECT folder, dataset, file_id, coalesce(status, 'missing') AS status,
       (SELECT count(*) FROM loadable_rows r
        WHERE r.file_id = c.file_id AND r.dataset = c.dataset) AS rows_loaded
FROM chosen_files c LEFT JOIN file_statuses USING (file_id, dataset)
