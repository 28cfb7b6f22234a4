-- The Mann-Whitney statistic, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT actual, (rank() OVER (ORDER BY pd_score) + count(*) OVER (ORDER BY pd_score)) / 2 AS mid
    FROM scored_loans
)
SELECT count(*) FILTER (actual = 1) AS n_defaults, count(*) FILTER (actual = 0) AS n_others,
       (sum(mid * actual) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * n_others, 0) AS roc_auc,
       2 * roc_auc - 1 AS gini
FROM ranked
