WITH incoming AS (
    SELECT * FROM (
        SELECT loan_id AS application_id, batch_no,
               COLUMNS(* EXCLUDE (loan_id, batch_no))::VARCHAR
        FROM typed_applications
    ) UNPIVOT INCLUDE NULLS (incoming_value FOR column_name
                             IN (COLUMNS(* EXCLUDE (application_id, batch_no))))
), stored AS (
    SELECT * FROM (
        SELECT client_id AS application_id, COLUMNS(* EXCLUDE (client_id))::VARCHAR FROM dwh_clients
    ) UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (application_id))))
    UNION ALL
    SELECT * FROM (
        SELECT loan_id, COLUMNS(* EXCLUDE (loan_id, client_id))::VARCHAR FROM dwh_loans
    ) UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (loan_id))))
)
SELECT application_id, column_name, incoming_value, stored_value,
       count(*) AS n_rows, min(batch_no) AS first_batch
FROM incoming JOIN stored USING (application_id, column_name)
WHERE incoming_value IS DISTINCT FROM stored_value
GROUP BY ALL
