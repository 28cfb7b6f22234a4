SELECT l.loan_id, l.client_id, gender, income, education, family_status, region_rating,
       product_type, principal, annuity, goods_price, f.* EXCLUDE (loan_id),
       status_default AS default_flag
FROM warehouse_load_loans l
LEFT JOIN warehouse_load_clients c ON c.client_id = l.client_id
LEFT JOIN features_after_load f ON f.loan_id = l.loan_id
