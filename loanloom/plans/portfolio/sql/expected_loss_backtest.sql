WITH loans AS (
    SELECT product_type, year(applied_on)::INT AS vintage, el, principal::DOUBLE AS principal, balance,
           default_flag IS NOT DISTINCT FROM 1 AS is_default,
           coalesce(is_default AND balance > 0 AND closed_on IS NOT NULL, false) AS is_settled,
           (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM loan_recoveries) r
            WHERE r.loan_id = l.loan_id) AS got_back
    FROM loan_exposures l LEFT JOIN loan_dates USING (loan_id) LEFT JOIN loan_defaults USING (loan_id)
)
SELECT product_type, vintage, count(*) AS n_loans, count(*) FILTER (is_default) AS n_defaults,
       count(*) FILTER (is_settled) AS n_settled,
       coalesce(sum(balance) FILTER (is_settled), 0)::DECIMAL(28, 2) AS settled_balance,
       coalesce(sum(got_back) FILTER (is_settled), 0)::DECIMAL(28, 2) AS recovered,
       (settled_balance - recovered)::DOUBLE / nullif(settled_balance, 0) AS realised_lgd,
       coalesce(sum(el), 0) AS expected_loss,
       coalesce(sum(0.45 * principal) FILTER (is_default), 0) AS with_defaults,
       coalesce(sum(0.45 * if(is_settled, balance, principal)) FILTER (is_default), 0) AS with_balances,
       coalesce(sum(if(is_settled, balance - got_back, 0.45 * principal)) FILTER (is_default), 0)
           AS with_recoveries
FROM loans GROUP BY product_type, vintage
