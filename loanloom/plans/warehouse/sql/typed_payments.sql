SELECT batch_no, sent_at,
       try_cast(regexp_extract(sk_id_curr, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS loan_id,
       try_cast(regexp_extract(num_instalment_number, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS instalment_no,
       try_cast(regexp_extract(days_instalment, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS due_day_offset,
       try_cast(regexp_extract(days_entry_payment, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS pay_day_offset,
       try_cast(regexp_extract(amt_instalment, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                AS DECIMAL(18, 2)) AS due_amount,
       try_cast(regexp_extract(amt_payment, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                AS DECIMAL(18, 2)) AS paid_amount,
       CASE WHEN pay_day_offset <= due_day_offset THEN 0
            ELSE try_cast(pay_day_offset::BIGINT - due_day_offset AS INT) END AS dpd_days,
       days_instalment, days_entry_payment
FROM installments_payments
