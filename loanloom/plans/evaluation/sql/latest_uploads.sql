SELECT *, least(floor(10 * pd_score), 9)::INT AS band
FROM score_uploads
WHERE loan_id IS NOT NULL AND pd_score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY run_no, loan_id ORDER BY scored_at DESC, pd_score DESC) = 1
