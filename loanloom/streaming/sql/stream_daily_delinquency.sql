SELECT sent_at::DATE AS sent_day, count(*) AS n_payments,
       count(*) FILTER (dpd_days >= 30) AS n_dpd30p,
       count(*) FILTER (coalesce(paid_amount, 0) < coalesce(due_amount, 0)) AS n_underpaid,
       count(*) FILTER (coalesce(paid_amount, 0) = 0) AS n_missed,
       coalesce(sum(due_amount), 0)::DECIMAL(28, 2) AS due_total,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total
FROM typed_payments
WHERE loan_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY sent_day
