WITH checked AS (
    SELECT 'dwh_clients' AS table_name, MAP {
        'bad_key': client_id IS NULL OR count(*) OVER (PARTITION BY client_id) > 1,
        'no_loan': NOT EXISTS (SELECT 1 FROM dwh_loans l WHERE l.client_id = c.client_id)} AS fails
    FROM dwh_clients c
    UNION ALL
    SELECT 'dwh_loans', MAP {
        'bad_key': loan_id IS NULL OR count(*) OVER (PARTITION BY loan_id) > 1,
        'unknown_client': NOT EXISTS (SELECT 1 FROM dwh_clients c WHERE c.client_id = l.client_id),
        'no_payment': NOT EXISTS (SELECT 1 FROM dwh_payments p WHERE p.loan_id = l.loan_id),
        'no_score': NOT EXISTS (SELECT 1 FROM stg_pd_scores s
                                WHERE s.loan_id = l.loan_id AND pd_score IS NOT NULL)}
    FROM dwh_loans l
    UNION ALL
    SELECT 'dwh_payments', MAP {
        'bad_key': payment_id IS NULL OR count(*) OVER (PARTITION BY payment_id) > 1,
        'unknown_loan': NOT EXISTS (SELECT 1 FROM dwh_loans l WHERE l.loan_id = p.loan_id),
        'null_match_key': instalment_no IS NULL OR due_day_offset IS NULL OR pay_day_offset IS NULL,
        'repeated_row': payment_id > min(payment_id) OVER (PARTITION BY
            loan_id, instalment_no, due_day_offset, pay_day_offset, due_amount, paid_amount, dpd_days)}
    FROM dwh_payments p
    UNION ALL
    SELECT 'stg_pd_scores', MAP {
        'bad_key': loan_id IS NULL OR count(*) OVER (PARTITION BY loan_id) > 1,
        'unknown_loan': NOT EXISTS (SELECT 1 FROM dwh_loans l WHERE l.loan_id = s.loan_id)}
    FROM stg_pd_scores s
), rules AS (
    SELECT 'dwh_clients' AS table_name, unnest(['bad_key', 'no_loan']) AS rule
    UNION ALL SELECT 'dwh_loans', unnest(['bad_key', 'unknown_client', 'no_payment', 'no_score'])
    UNION ALL
    SELECT 'dwh_payments', unnest(['bad_key', 'unknown_loan', 'null_match_key', 'repeated_row'])
    UNION ALL SELECT 'stg_pd_scores', unnest(['bad_key', 'unknown_loan'])
)
SELECT table_name, rule, count(fails) AS n_checked, count(*) FILTER (fails[rule]) AS n_failed
FROM rules LEFT JOIN checked USING (table_name)
GROUP BY ALL
