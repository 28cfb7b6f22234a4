WITH typed AS (
    SELECT try_cast(regexp_extract(sk_id_curr, whole, 1) AS BIGINT) AS id,
           if(rtrim(code_gender, ' ') IN ('M', 'F', 'm', 'f'), code_gender, NULL) AS gender,
           try_cast(regexp_extract(amt_income_total, amount, 1) AS DECIMAL(18, 2)) AS income,
           name_education_type AS education, name_family_status AS family_status,
           try_cast(regexp_extract(region_rating_client, whole, 1) AS INT) AS region_rating,
           name_contract_type AS product_type,
           try_cast(regexp_extract(amt_credit, amount, 1) AS DECIMAL(18, 2)) AS principal,
           try_cast(regexp_extract(amt_annuity, amount, 1) AS DECIMAL(18, 2)) AS annuity,
           try_cast(regexp_extract(amt_goods_price, amount, 1) AS DECIMAL(18, 2)) AS goods_price,
           if(regexp_full_match(target, ' *[+]?0*1 *'), 1, 0) AS status_default
    FROM (SELECT *, '^ *([+-]?[0-9]+) *$' AS whole,
                 '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$' AS amount
          FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_rekeyed))
), accepted AS (
    SELECT id, min(gender)[:1] AS gender, min(income) AS income, min(education)[:100] AS education,
           min(family_status)[:100] AS family_status, min(region_rating) AS region_rating,
           min(product_type)[:50] AS product_type, min(principal) AS principal,
           min(annuity) AS annuity, min(goods_price) AS goods_price,
           min(status_default) AS status_default
    FROM typed t WHERE id IS NOT NULL GROUP BY id
    HAVING count(DISTINCT (
               [lower(rtrim(text, ' '))
                FOR text IN [t.gender, t.education, t.family_status, t.product_type]],
               t.income, t.region_rating, t.principal, t.annuity, t.goods_price, t.status_default)) = 1
       AND count(*) FILTER (length(rtrim(t.education, ' ')) > 100
                            OR length(rtrim(t.family_status, ' ')) > 100
                            OR length(rtrim(t.product_type, ' ')) > 50) = 0
), clients AS (
    SELECT *, false AS client_is_new FROM dwh_clients
    UNION ALL
    SELECT id, gender, income, education, family_status, region_rating, true
    FROM accepted ANTI JOIN dwh_clients ON id = client_id
), loans AS (
    SELECT *, false AS is_new FROM dwh_loans
    UNION ALL
    SELECT id, id, product_type, principal, annuity, goods_price, status_default, true
    FROM accepted ANTI JOIN dwh_loans ON id = loan_id
)
SELECT client_id, loan_id, gender, income, education, family_status, region_rating, product_type,
       principal, annuity, goods_price, status_default, client_is_new,
       coalesce(is_new, false) AS loan_is_new
FROM clients LEFT JOIN loans USING (client_id)
