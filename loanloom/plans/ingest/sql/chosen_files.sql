SELECT folder, dataset,
       coalesce(min(file_id) FILTER (file_name = dataset || '.csv'),
                min(file_id) FILTER (file_name = dataset || '.csv.csv'),
                min(file_id) FILTER (file_name LIKE '%.csv' AND lower_name = dataset || '.csv')
       ) AS file_id
FROM named_files
GROUP BY folder, dataset
