WITH steps AS (
    SELECT run_no AS from_run, lead(run_no) OVER (ORDER BY run_no) AS to_run
    FROM (SELECT DISTINCT run_no FROM latest_uploads)
    QUALIFY to_run IS NOT NULL
), earlier AS (
    SELECT steps.*, loan_id, band AS from_band FROM steps JOIN latest_uploads ON run_no = from_run
), later AS (
    SELECT steps.*, loan_id, band AS to_band FROM steps JOIN latest_uploads ON run_no = to_run
), moves AS (
    SELECT from_run, to_run, from_band, to_band, count(*) AS n_loans
    FROM earlier FULL JOIN later USING (from_run, to_run, loan_id)
    GROUP BY ALL
)
SELECT *, n_loans / sum(n_loans) OVER (PARTITION BY from_run, from_band) AS share FROM moves
