WITH winners AS (
    SELECT * FROM latest_uploads QUALIFY run_no = max(run_no) OVER (PARTITION BY loan_id)
), staged AS (
    SELECT loan_id, coalesce(w.pd_score, s.pd_score) AS pd_score, w.run_no
    FROM winners w FULL JOIN stg_pd_scores s USING (loan_id)
)
SELECT loan_id, pd_score, run_no, coalesce(pd_score, 0) * 0.45 * principal AS el
FROM staged LEFT JOIN dwh_loans USING (loan_id)
