-- What a payment load appends, without the ids that it hands out.
SELECT loan_id, instalment_no, due_day_offset, pay_day_offset, due_amount, paid_amount, dpd_days
FROM typed_payments
SEMI JOIN warehouse_load_loans USING (loan_id)
ANTI JOIN dwh_payments USING (loan_id, instalment_no, due_day_offset, pay_day_offset)
