SELECT batch_no,
       CASE WHEN loan_id IS NULL THEN 'bad_id'
            WHEN is_new IS NULL THEN 'unknown_loan'
            WHEN is_stored THEN 'already_stored'
            WHEN instalment_no IS NULL OR due_day_offset IS NULL OR pay_day_offset IS NULL
                THEN 'inserted_null_key'
            ELSE 'inserted' END AS outcome,
       count(*) AS n_rows, count(DISTINCT loan_id) AS n_loans,
       coalesce(sum(due_amount), 0)::DECIMAL(28, 2) AS due_total,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total
FROM typed_payments
LEFT JOIN warehouse_load_loans USING (loan_id)
LEFT JOIN (SELECT DISTINCT loan_id, instalment_no, due_day_offset, pay_day_offset, true AS is_stored
           FROM dwh_payments) USING (loan_id, instalment_no, due_day_offset, pay_day_offset)
GROUP BY ALL
