SELECT client_id, count(*) AS n_loans, count(*) FILTER (default_flag = 1) AS n_defaults,
       coalesce(sum(principal), 0)::DECIMAL(28, 2) AS exposure, max(pd_score) AS highest_pd,
       coalesce(sum(el), 0) AS expected_loss,
       coalesce(sum(principal) FILTER (default_flag IS DISTINCT FROM 1 AND client_id IN (
           SELECT client_id FROM dwh_loans WHERE status_default = 1
       )), 0)::DECIMAL(28, 2) AS cross_default_exposure
FROM loan_exposures GROUP BY client_id
