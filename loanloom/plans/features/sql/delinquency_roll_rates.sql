WITH buckets AS (
    SELECT loan_id, step,
           CASE WHEN delay >= 90 THEN 90 WHEN delay >= 60 THEN 60 WHEN delay >= 30 THEN 30
                WHEN delay >= 1 THEN 1 ELSE 0 END AS bucket
    FROM stored_instalments
)
SELECT product_type, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY product_type, a.bucket) AS roll_rate
FROM buckets a
JOIN buckets b ON b.loan_id = a.loan_id AND b.step = a.step + 1
JOIN dwh_loans l ON l.loan_id = a.loan_id
GROUP BY product_type, a.bucket, b.bucket
