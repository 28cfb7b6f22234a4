SELECT DISTINCT pd_score AS threshold,
       (sum(actual) OVER flagged)::BIGINT AS tp, (sum(1 - actual) OVER flagged)::BIGINT AS fp,
       tp / nullif(sum(actual) OVER (), 0) AS tpr, fp / nullif(sum(1 - actual) OVER (), 0) AS fpr,
       tp / (tp + fp) AS "precision",
       (sum(coalesce(principal, 0)) OVER () - sum(coalesce(principal, 0)) OVER flagged)
           ::DECIMAL(28, 2) AS passed_exposure
FROM scored_loans
WINDOW flagged AS (ORDER BY pd_score DESC)
