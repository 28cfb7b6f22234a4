-- Every column has a row of no loan and no value as well, so that all pairs occur.
WITH numbers AS (
    SELECT loan_id, feature, number FROM loan_numbers
    UNION ALL SELECT loan_id, 'default_flag', status_default FROM dwh_loans
    UNION ALL SELECT NULL, feature, NULL FROM feature_names WHERE is_numeric
    UNION ALL SELECT NULL, 'default_flag', NULL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.number + b.number) AS n_pairs,
       if(count(DISTINCT a.number) FILTER (b.number IS NOT NULL) > 1
              AND count(DISTINCT b.number) FILTER (a.number IS NOT NULL) > 1,
          corr(a.number, b.number), NULL) AS correlation
FROM numbers a JOIN numbers b ON b.loan_id IS NOT DISTINCT FROM a.loan_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
