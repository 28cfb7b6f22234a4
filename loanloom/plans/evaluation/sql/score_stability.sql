WITH counted AS (
    SELECT run_no, band,
           (SELECT count(*) FROM latest_uploads u
            WHERE u.run_no = g.run_no AND u.band = g.band) AS n_run,
           (SELECT count(*) FROM stg_pd_scores
            WHERE pd_score BETWEEN 0 AND 1 AND least(floor(10 * pd_score), 9) = g.band) AS n_staged
    FROM (SELECT DISTINCT run_no, unnest(range(10))::INT AS band FROM latest_uploads) g
), terms AS (
    SELECT *, (n_run + 0.5)::DOUBLE / (sum(n_run) OVER run + 5) AS now,
           (n_staged + 0.5)::DOUBLE / (sum(n_staged) OVER run + 5) AS before,
           (now - before) * ln(now / before) AS psi_term
    FROM counted
    WINDOW run AS (PARTITION BY run_no)
)
SELECT * EXCLUDE (now, before), sum(psi_term) OVER (PARTITION BY run_no) AS psi FROM terms
