WITH filled AS (
    SELECT *, median(number) OVER (PARTITION BY feature) AS middle, coalesce(number, middle) AS x
    FROM loan_numbers
)
SELECT feature, count(number) AS n_present, count(loan_id) - count(number) AS n_missing,
       max(middle) AS median, if(min(x) = max(x), 0, stddev_pop(x)) AS std,
       if(std = 0, 1, std) AS divisor
FROM feature_names LEFT JOIN filled USING (feature)
WHERE is_numeric
GROUP BY feature
