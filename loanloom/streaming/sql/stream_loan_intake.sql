WITH earliest AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS n_rows
    FROM typed_applications ANTI JOIN dwh_loans USING (loan_id)
    WHERE loan_id IS NOT NULL
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY loan_id)
)
SELECT loan_id, n_rows, batch_no AS first_batch,
       CASE WHEN count(DISTINCT (product_type, principal, annuity, goods_price, status_default)) > 1
                THEN 'conflict'
            WHEN bool_or(loan_too_long) THEN 'too_long'
            ELSE 'booked' END AS status,
       if(status = 'booked', min(product_type), NULL) AS product_type,
       if(status = 'booked', min(principal), NULL) AS principal,
       if(status = 'booked', min(annuity), NULL) AS annuity,
       if(status = 'booked', min(goods_price), NULL) AS goods_price,
       if(status = 'booked', min(status_default), NULL) AS status_default
FROM earliest
GROUP BY loan_id, n_rows, batch_no
