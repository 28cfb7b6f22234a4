WITH exits AS (
    SELECT product_type, coalesce(bool_or(dpd_days >= 30), false) AS has_onset,
           coalesce(min(instalment_no) FILTER (dpd_days >= 30), max(instalment_no)) AS exit
    FROM dwh_payments JOIN dwh_loans USING (loan_id)
    WHERE instalment_no IS NOT NULL
    GROUP BY loan_id, product_type
), counted AS (
    SELECT product_type, exit AS instalment_no,
           (sum(count(*)) OVER (PARTITION BY product_type ORDER BY exit DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (has_onset) AS n_onsets, count(*) FILTER (NOT has_onset) AS n_censored
    FROM exits
    GROUP BY product_type, exit
)
SELECT *, product((n_at_risk - n_onsets) / n_at_risk)
              OVER (PARTITION BY product_type ORDER BY instalment_no) AS survival
FROM counted
