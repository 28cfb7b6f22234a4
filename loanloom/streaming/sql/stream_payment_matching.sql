SELECT loan_id, if(application_batch IS NULL, 'waiting', 'released') AS status, application_batch,
       count(*) AS n_payments, count(*) FILTER (batch_no < application_batch) AS n_early,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total
FROM typed_payments
ANTI JOIN dwh_loans USING (loan_id)
LEFT JOIN (SELECT loan_id, min(batch_no) AS application_batch
           FROM typed_applications GROUP BY loan_id) USING (loan_id)
WHERE loan_id IS NOT NULL
GROUP BY loan_id, application_batch
