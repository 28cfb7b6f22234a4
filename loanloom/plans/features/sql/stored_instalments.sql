SELECT loan_id, due_day_offset, instalment_no, count(*) AS n_pieces,
       max(coalesce(due_amount, 0))::DECIMAL(18, 2) AS owed,
       sum(coalesce(paid_amount, 0))::DECIMAL(28, 2) AS paid,
       max(pay_day_offset) AS last_pay_day, max(coalesce(dpd_days, 0)) AS delay,
       row_number() OVER (PARTITION BY loan_id ORDER BY due_day_offset, instalment_no) AS step
FROM (SELECT DISTINCT * EXCLUDE (payment_id) FROM dwh_payments)
WHERE due_day_offset IS NOT NULL AND instalment_no IS NOT NULL
GROUP BY loan_id, due_day_offset, instalment_no
