SELECT *, (pd_score >= 0.5)::INT AS predicted_default
FROM (
    SELECT loan_id,
           1 / (1 + exp(-(SELECT * FROM saved_intercept) - coalesce(sum(points), 0))) AS pd_score
    FROM dwh_loans LEFT JOIN loan_points USING (loan_id)
    GROUP BY loan_id
)
