SELECT l.loan_id, l.client_id, gender, income, education, family_status, region_rating,
       product_type, principal, annuity, goods_price, f.* EXCLUDE (loan_id),
       status_default AS default_flag
FROM dwh_loans l
LEFT JOIN dwh_clients c ON c.client_id = l.client_id
LEFT JOIN loan_pay_features f ON f.loan_id = l.loan_id
