SELECT band::INT AS band, count(loan_id) AS n_loans, count(*) FILTER (actual = 1) AS n_defaults,
       avg(pd_score) AS mean_score, avg(actual) AS default_rate,
       avg((pd_score - actual) ** 2) AS brier
FROM range(10) bands(band) LEFT JOIN scored_loans ON band = least(floor(10 * pd_score), 9)
GROUP BY band
