SELECT d.* REPLACE (nullif(gender, '') AS gender, nullif(education, '') AS education,
                    nullif(family_status, '') AS family_status,
                    nullif(product_type, '') AS product_type),
       pd_score
FROM model_dataset d LEFT JOIN stg_pd_scores s ON s.loan_id = d.loan_id
