SELECT file_id, dataset, count(*) AS n_rows,
       sum(len(expected) - list_count(map_values(cell)))::BIGINT AS n_null_cells
FROM loadable_rows
JOIN chosen_files USING (file_id, dataset)
JOIN delivered_layouts USING (dataset)
GROUP BY file_id, dataset
