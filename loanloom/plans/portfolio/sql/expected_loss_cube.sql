SELECT grouping(product_type, region_rating, education)::INT AS level,
       product_type, region_rating, education,
       count(*) AS n_loans, count(*) FILTER (default_flag = 1) AS n_defaults,
       count(*) - count(pd_score) AS n_unscored,
       coalesce(sum(principal), 0)::DECIMAL(28, 2) AS exposure,
       coalesce(sum(principal) FILTER (pd_score IS NULL), 0)::DECIMAL(28, 2) AS unscored_exposure,
       coalesce(sum(principal) FILTER (default_flag = 1), 0)::DECIMAL(28, 2) AS defaulted_exposure,
       coalesce(sum(el), 0) AS expected_loss
FROM loan_exposures
GROUP BY CUBE (product_type, region_rating, education)
HAVING count(*) > 0
