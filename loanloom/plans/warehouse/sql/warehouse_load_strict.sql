WITH batches AS (
    SELECT DISTINCT batch_no FROM application_train
), client_ids AS (
    SELECT batch_no, loan_id, count(*) AS n, count(*) FILTER (client_too_long) AS n_long
    FROM (SELECT DISTINCT batch_no, loan_id, gender, income, education, family_status,
                          region_rating, client_too_long
          FROM typed_applications
          WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT client_id FROM dwh_clients))
    GROUP BY ALL
), loan_ids AS (
    SELECT batch_no, loan_id, count(*) AS n, count(*) FILTER (loan_too_long) AS n_long,
           loan_id NOT IN (SELECT client_id FROM dwh_clients) AS needs_client
    FROM typed_applications ANTI JOIN dwh_loans USING (loan_id)
    WHERE loan_id IS NOT NULL
    GROUP BY batch_no, loan_id
), clients AS (
    SELECT batch_no, 'clients' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_candidates,
           count(*) FILTER (n > 1) AS n_repeated_ids,
           coalesce(sum(n_long), 0)::BIGINT AS n_too_long, 0::BIGINT AS n_without_client
    FROM batches LEFT JOIN client_ids USING (batch_no)
    GROUP BY batch_no
), loans AS (
    SELECT batch_no, 'loans', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1),
           coalesce(sum(n_long), 0)::BIGINT,
           coalesce(sum(n) FILTER (needs_client AND n_repeated_ids + n_too_long > 0), 0)::BIGINT
    FROM clients LEFT JOIN loan_ids USING (batch_no)
    GROUP BY batch_no
)
SELECT *, n_repeated_ids + n_too_long + n_without_client = 0 AS committed,
       if(committed, n_candidates, 0) AS n_inserted
FROM (SELECT * FROM clients UNION ALL SELECT * FROM loans)
