SELECT loan_id, product_type, region_rating,
       row_number() OVER (PARTITION BY product_type, region_rating
                          ORDER BY el DESC, loan_id)::INT AS watch_rank,
       pd_score, principal, el, max_dpd, cnt_missed
FROM loan_exposures
WHERE default_flag IS DISTINCT FROM 1 AND el IS NOT NULL
QUALIFY watch_rank <= 10
