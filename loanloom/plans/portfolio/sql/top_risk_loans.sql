SELECT row_number() OVER (ORDER BY pd_score DESC NULLS LAST, loan_id)::INT AS risk_rank, *
FROM pd_scores_view
QUALIFY risk_rank <= 10
