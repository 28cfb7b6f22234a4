WITH loans AS (
    SELECT product_type, principal, balance, date_trunc('month', applied_on)::DATE AS vintage,
           status_default = 1 AND defaulted_on IS NULL AS is_undated,
           if(status_default = 1 AND defaulted_on <= DATE '2025-02-28',
              date_diff('month', vintage, defaulted_on), NULL) AS default_age,
           unnest(range(date_diff('month', vintage, DATE '2025-02-28') + 1))::INT AS age
    FROM dwh_loans JOIN loan_dates USING (loan_id) LEFT JOIN loan_defaults USING (loan_id)
    WHERE applied_on <= DATE '2025-02-28'
)
SELECT product_type, vintage, age, count(*) AS n_loans,
       coalesce(sum(principal), 0)::DECIMAL(28, 2) AS exposure,
       count(*) FILTER (is_undated) AS n_undated,
       count(*) FILTER (default_age <= age) AS n_defaults,
       coalesce(sum(balance) FILTER (default_age <= age), 0)::DECIMAL(28, 2) AS defaulted_balance,
       n_defaults / n_loans AS default_rate
FROM loans GROUP BY product_type, vintage, age
