SELECT l.*, pd_score, if(status_default = 1, 1, 0) AS actual, (pd_score >= 0.5)::INT AS predicted
FROM dwh_loans l JOIN stg_pd_scores USING (loan_id)
WHERE pd_score BETWEEN 0 AND 1
