WITH steps AS (
    SELECT NULL AS run_no, true AS refreshed, NULL AS shown
    UNION ALL
    SELECT run_no, is_valid, max(if(is_valid, run_no, NULL)) OVER (ORDER BY run_no) FROM run_verdicts
), exported AS (
    SELECT s.run_no, refreshed, l.loan_id, max_dpd, principal,
           if(shown IS NULL, l.pd_score, u.pd_score) AS score
    FROM steps s
    LEFT JOIN loan_exposures l ON true
    LEFT JOIN score_uploads u ON u.run_no = shown AND u.loan_id = l.loan_id
)
SELECT run_no, refreshed, count(loan_id) AS n_rows, count(score) AS n_scored,
       count(*) FILTER (score >= 0.5) AS n_flagged,
       coalesce(sum(score * 0.45 * principal::DOUBLE), 0) AS expected_loss,
       coalesce(sum(score * 0.45 * principal::DOUBLE) FILTER (max_dpd >= 30), 0) AS late_expected_loss
FROM exported GROUP BY ALL
