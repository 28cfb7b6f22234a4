SELECT loan_id,
       CASE WHEN loan_id IS NULL THEN 'bad_id'
            WHEN loan_id IN (SELECT loan_id FROM typed_applications) THEN 'application_rejected'
            ELSE 'no_application' END AS reason,
       count(*) AS n_payments, coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM typed_payments ANTI JOIN warehouse_load_loans USING (loan_id)
GROUP BY loan_id
