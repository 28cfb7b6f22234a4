-- Every landing file against both datasets, with its name in ASCII lower case.
SELECT *, translate(file_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_name,
       unnest(['application_train', 'installments_payments']) AS dataset
FROM landing_files
