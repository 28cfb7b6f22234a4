WITH lenient AS (
    SELECT loan_id, due_amount, paid_amount, dpd_days AS strict_dpd,
           try_cast(regexp_extract(days_instalment, '^ *([+-]?[0-9]+)([.]0+)? *$', 1) AS INT) AS due,
           try_cast(regexp_extract(days_entry_payment, '^ *([+-]?[0-9]+)([.]0+)? *$', 1) AS INT) AS pay,
           CASE WHEN pay <= due THEN 0 ELSE try_cast(pay::BIGINT - due AS INT) END AS dpd_days
    FROM typed_payments
    WHERE loan_id IS NOT NULL
)
SELECT loan_id,
       count(*) AS n_instalments,
       trunc(avg(coalesce(dpd_days, 0)))::INT AS avg_dpd,
       max(coalesce(dpd_days, 0)) AS max_dpd,
       count(*) FILTER (dpd_days >= 30) AS cnt_dpd30p,
       count(*) FILTER (dpd_days >= 60) AS cnt_dpd60p,
       count(*) FILTER (dpd_days >= 90) AS cnt_dpd90p,
       count(*) FILTER (coalesce(paid_amount, 0) < coalesce(due_amount, 0)) AS cnt_underpay,
       count(*) FILTER (coalesce(paid_amount, 0) = 0) AS cnt_missed,
       count(dpd_days) FILTER (strict_dpd IS NULL) AS n_recovered,
       max(coalesce(strict_dpd, 0)) AS strict_max_dpd
FROM lenient
GROUP BY loan_id
