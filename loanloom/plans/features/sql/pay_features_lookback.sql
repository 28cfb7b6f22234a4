SELECT loan_id, lookback_days,
       count(*) AS n_instalments,
       trunc(avg(coalesce(dpd_days, 0)))::INT AS avg_dpd,
       max(coalesce(dpd_days, 0)) AS max_dpd,
       count(*) FILTER (dpd_days >= 30) AS cnt_dpd30p,
       count(*) FILTER (dpd_days >= 60) AS cnt_dpd60p,
       count(*) FILTER (dpd_days >= 90) AS cnt_dpd90p,
       count(*) FILTER (coalesce(paid_amount, 0) < coalesce(due_amount, 0)) AS cnt_underpay,
       count(*) FILTER (coalesce(paid_amount, 0) = 0) AS cnt_missed
FROM (SELECT *, unnest([90, 180, 365, 730]) AS lookback_days FROM dwh_payments)
WHERE due_day_offset BETWEEN -lookback_days AND 0
GROUP BY loan_id, lookback_days
