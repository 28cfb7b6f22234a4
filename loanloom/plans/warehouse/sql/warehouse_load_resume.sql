SELECT l.loan_id, client_id, count(p.loan_id) AS n_payments,
       count(p.loan_id) FILTER (
           instalment_no IS NULL OR due_day_offset IS NULL OR pay_day_offset IS NULL) AS n_null_key,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total
FROM warehouse_load_loans l
LEFT JOIN (SELECT * FROM dwh_payments UNION ALL BY NAME SELECT * FROM inserted_payments) p
       ON p.loan_id = l.loan_id
GROUP BY ALL
