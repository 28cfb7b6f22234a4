SELECT DISTINCT loan_id, instalment_no, due_day_offset, pay_day_offset, due_amount, paid_amount, dpd_days
FROM typed_payments p SEMI JOIN warehouse_load_loans USING (loan_id)
WHERE NOT EXISTS (SELECT 1 FROM dwh_payments s
                  WHERE s.loan_id = p.loan_id
                    AND s.instalment_no IS NOT DISTINCT FROM p.instalment_no
                    AND s.due_day_offset IS NOT DISTINCT FROM p.due_day_offset
                    AND s.pay_day_offset IS NOT DISTINCT FROM p.pay_day_offset)
