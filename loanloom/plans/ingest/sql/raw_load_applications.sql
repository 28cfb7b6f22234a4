SELECT file_id, cell['sk_id_curr'] AS sk_id_curr, cell['target'] AS target,
       cell['name_contract_type'] AS name_contract_type, cell['code_gender'] AS code_gender,
       cell['amt_income_total'] AS amt_income_total, cell['amt_credit'] AS amt_credit,
       cell['amt_annuity'] AS amt_annuity, cell['amt_goods_price'] AS amt_goods_price,
       cell['name_education_type'] AS name_education_type,
       cell['name_family_status'] AS name_family_status,
       cell['region_rating_client'] AS region_rating_client,
       cell['sales_channel'] AS sales_channel, cell['remarks'] AS remarks
FROM loadable_rows JOIN chosen_files USING (file_id, dataset)
WHERE dataset = 'application_train'
