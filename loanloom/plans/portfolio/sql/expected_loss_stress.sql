SELECT product_type, scenario, count(*) AS n_loans,
       coalesce(sum(principal), 0)::DECIMAL(28, 2) AS exposure,
       count(*) - count(stressed) AS n_unscored,
       coalesce(sum(principal) FILTER (stressed IS NULL), 0)::DECIMAL(28, 2) AS unscored_exposure,
       avg(stressed) AS mean_pd,
       coalesce(sum(stressed * lgd * principal::DOUBLE), 0) AS expected_loss
FROM (SELECT *, if(pd_score BETWEEN 0 AND 1,
                   factor * pd_score / (factor * pd_score + 1 - pd_score), NULL) AS stressed
      FROM (SELECT *, unnest(['base', 'adverse', 'severe']) AS scenario,
                   unnest([1, 1.5, 2.5]::DOUBLE[]) AS factor,
                   unnest([0.45, 0.55, 0.65]::DOUBLE[]) AS lgd
            FROM loan_exposures))
GROUP BY product_type, scenario
