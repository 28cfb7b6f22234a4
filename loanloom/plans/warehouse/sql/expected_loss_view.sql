SELECT loan_id, client_id, coalesce(pd_score, 0) AS pd, principal AS ead, 0.45::DOUBLE AS lgd,
       pd * lgd * ead AS el
FROM dwh_loans LEFT JOIN stg_pd_scores USING (loan_id)
