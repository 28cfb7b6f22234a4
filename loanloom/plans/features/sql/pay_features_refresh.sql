SELECT a.*, a.n_instalments - coalesce(b.n_instalments, 0) AS n_new,
       CASE WHEN n_new = 0 THEN 'unchanged'
            WHEN b.loan_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS change
FROM features_after_load a LEFT JOIN loan_pay_features b ON b.loan_id = a.loan_id
