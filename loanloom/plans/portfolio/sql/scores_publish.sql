WITH valid_runs AS (
    SELECT run_no FROM score_uploads
    GROUP BY run_no
    HAVING count(DISTINCT loan_id) = count(*) AND count(*) FILTER (NOT isfinite(pd_score)) = 0
)
SELECT loan_id, pd_score, run_no
FROM score_uploads WHERE run_no = (SELECT max(run_no) FROM valid_runs)
UNION ALL
SELECT loan_id, pd_score, NULL FROM stg_pd_scores WHERE NOT EXISTS (SELECT 1 FROM valid_runs)
