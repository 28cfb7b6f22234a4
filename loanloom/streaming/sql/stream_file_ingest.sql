SELECT file_id, dataset, status, count(cell) AS rows_loaded,
       count(cell) - count(cell['sk_id_curr']) AS n_without_id
FROM named_files
JOIN file_statuses USING (file_id, dataset)
LEFT JOIN loadable_rows USING (file_id, dataset)
WHERE lower_name IN (dataset || '.csv', dataset || '.csv.csv')
GROUP BY ALL
