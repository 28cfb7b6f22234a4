SELECT *, pd_score * 0.45::DOUBLE * principal::DOUBLE AS el
FROM model_dataset LEFT JOIN stg_pd_scores USING (loan_id)
