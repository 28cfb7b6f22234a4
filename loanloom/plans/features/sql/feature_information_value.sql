WITH bins AS (
    SELECT feature, bin, count(*) AS n_loans, count(*) FILTER (default_flag = 1) AS n_defaults
    FROM loan_bins
    GROUP BY ALL
), shares AS (
    SELECT *,
           (n_loans - n_defaults + 0.5)
               / (sum(n_loans - n_defaults) OVER own + count(*) OVER own / 2) AS good,
           (n_defaults + 0.5) / (sum(n_defaults) OVER own + count(*) OVER own / 2) AS bad
    FROM bins
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, bin, n_loans, n_defaults, ln(good / bad) AS woe,
       sum(ln(good / bad) * (good - bad)) OVER (PARTITION BY feature) AS information_value
FROM shares
