SELECT 'application_train' AS dataset,
       ['sk_id_curr', 'target', 'name_contract_type', 'code_gender', 'amt_income_total',
        'amt_credit', 'amt_annuity', 'amt_goods_price', 'name_education_type',
        'name_family_status', 'region_rating_client', 'sales_channel', 'remarks'] AS expected
UNION ALL
SELECT 'installments_payments',
       ['sk_id_curr', 'num_instalment_number', 'days_instalment', 'days_entry_payment',
        'amt_instalment', 'amt_payment', 'pay_channel']
