SELECT sk_id_curr, batch_no,
       try_cast(regexp_extract(sk_id_curr, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS loan_id,
       if(code_gender IN ('M', 'F'), code_gender, NULL) AS gender,
       try_cast(regexp_extract(amt_income_total, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                AS DECIMAL(18, 2)) AS income,
       name_education_type AS education,
       name_family_status AS family_status,
       try_cast(regexp_extract(region_rating_client, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS region_rating,
       name_contract_type AS product_type,
       try_cast(regexp_extract(amt_credit, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                AS DECIMAL(18, 2)) AS principal,
       try_cast(regexp_extract(amt_annuity, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                AS DECIMAL(18, 2)) AS annuity,
       try_cast(regexp_extract(amt_goods_price, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                AS DECIMAL(18, 2)) AS goods_price,
       if(regexp_full_match(target, ' *[+]?0*1 *'), 1, 0) AS status_default,
       coalesce(length(name_education_type) > 100 OR length(name_family_status) > 100, false)
           AS client_too_long,
       coalesce(length(name_contract_type) > 50, false) AS loan_too_long
FROM application_train
