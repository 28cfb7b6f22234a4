SELECT * EXCLUDE (delay, step), sum(owed - paid) OVER (PARTITION BY loan_id ORDER BY step) AS arrears
FROM stored_instalments
