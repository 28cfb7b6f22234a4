WITH added AS (
    SELECT 'clients' AS table_name, count(*) FILTER (NOT is_new) AS n_stored,
           count(*) FILTER (is_new) AS n_first, 0::BIGINT AS n_second
    FROM warehouse_load_clients
    UNION ALL
    SELECT 'loans', count(*) FILTER (NOT is_new), count(*) FILTER (is_new), 0
    FROM warehouse_load_loans
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM dwh_payments), count(*),
           count(*) FILTER (instalment_no IS NULL OR due_day_offset IS NULL OR pay_day_offset IS NULL)
    FROM inserted_payments
)
SELECT *, n_stored + n_first + n_second AS n_final, n_final AS n_distinct_ids FROM added
