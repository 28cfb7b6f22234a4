WITH ranked AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY pd_score DESC, loan_id) - 1)
                   // count(*) OVER ())::INT AS decile,
           avg(actual) OVER () AS overall_rate
    FROM scored_loans
)
SELECT decile, count(*) AS n_loans, sum(actual)::BIGINT AS n_defaults,
       min(pd_score) AS min_score, max(pd_score) AS max_score, avg(actual) AS default_rate,
       avg(actual) / nullif(max(overall_rate), 0) AS lift,
       sum(sum(actual)) OVER (ORDER BY decile) / nullif(sum(sum(actual)) OVER (), 0) AS captured_share
FROM ranked
GROUP BY decile
