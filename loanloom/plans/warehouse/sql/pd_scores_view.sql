SELECT d.* EXCLUDE (default_flag)
           RENAME (principal AS amt_credit, annuity AS amt_annuity, goods_price AS amt_goods_price),
       pd_score, default_flag
FROM model_dataset d LEFT JOIN stg_pd_scores s ON s.loan_id = d.loan_id
