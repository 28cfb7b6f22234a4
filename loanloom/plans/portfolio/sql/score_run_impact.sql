WITH faults AS (
    SELECT run_no, count(*) - count(loan_id) AS n_null_ids,
           count(DISTINCT loan_id) FILTER (n_alike > 1) AS n_repeated_ids,
           count(*) FILTER (NOT isfinite(pd_score)) AS n_not_finite
    FROM (SELECT *, count(*) OVER (PARTITION BY run_no, loan_id) AS n_alike FROM score_uploads)
    GROUP BY run_no
), outcomes AS (
    SELECT v.run_no, is_valid, principal, el, l.pd_score AS before,
           if(is_valid, u.pd_score, l.pd_score) AS after
    FROM run_verdicts v
    LEFT JOIN loan_exposures l ON true
    LEFT JOIN score_uploads u ON is_valid AND u.run_no = v.run_no AND u.loan_id = l.loan_id
)
SELECT run_no, is_valid, n_null_ids, n_repeated_ids, n_not_finite,
       count(*) FILTER (is_valid AND after NOT BETWEEN 0 AND 1) AS n_out_of_range,
       count(before + after) FILTER (is_valid) AS n_rescored,
       count(after) FILTER (before IS NULL) AS n_newly_scored,
       count(*) FILTER (after >= 0.5 AND coalesce(before, 0) < 0.5) AS n_newly_flagged,
       count(*) FILTER (after < 0.5 AND before >= 0.5) AS n_cleared,
       count(before) FILTER (after IS NULL) AS n_dropped,
       coalesce(sum(el), 0) AS el_before,
       coalesce(sum(el) FILTER (after IS NULL), 0) AS el_dropped,
       coalesce(sum(after * 0.45 * principal::DOUBLE), 0) AS el_after
FROM outcomes JOIN faults USING (run_no)
GROUP BY ALL
