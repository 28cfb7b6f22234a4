SELECT *, false AS is_new FROM dwh_loans
UNION ALL
SELECT loan_id, loan_id, product_type, principal, annuity, goods_price, status_default, true
FROM accepted_applications ANTI JOIN dwh_loans USING (loan_id)
