-- Whether publishing takes each scoring run.
SELECT run_no,
       count(DISTINCT loan_id) = count(*) AND count(*) FILTER (NOT isfinite(pd_score)) = 0 AS is_valid
FROM score_uploads GROUP BY run_no
