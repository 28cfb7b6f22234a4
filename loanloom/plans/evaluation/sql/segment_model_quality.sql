WITH segments AS (
    SELECT * FROM (
        SELECT actual, predicted, pd_score, gender, education, family_status,
               region_rating::VARCHAR AS region_rating, product_type
        FROM scored_loans LEFT JOIN dwh_clients USING (client_id)
    ) UNPIVOT INCLUDE NULLS (segment FOR feature
                             IN (gender, education, family_status, region_rating, product_type))
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid
    FROM segments
    WINDOW by_score AS (PARTITION BY feature, segment ORDER BY pd_score)
)
SELECT feature, segment, count(*) AS n_loans, sum(actual)::BIGINT AS n_defaults,
       avg(predicted) AS flagged_share, avg(predicted) FILTER (actual = 1) AS recall,
       avg(predicted) FILTER (actual = 0) AS false_alarm_rate,
       (sum(mid * actual) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * (n_loans - n_defaults), 0) AS roc_auc
FROM ranked
GROUP BY feature, segment
