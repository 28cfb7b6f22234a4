WITH accepted AS (
    SELECT * FROM application_versions
    QUALIFY count(*) OVER (PARTITION BY loan_id, batch_no) = 1
        AND NOT client_too_long AND NOT loan_too_long
), firsts AS (
    SELECT *, loan_id NOT IN (SELECT client_id FROM dwh_clients) AS new_client,
           loan_id NOT IN (SELECT loan_id FROM dwh_loans) AS new_loan
    FROM accepted
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY loan_id)
), placed AS (
    SELECT p.*, EXISTS (SELECT 1 FROM dwh_loans l WHERE l.loan_id = p.loan_id)
             OR EXISTS (SELECT 1 FROM firsts f
                        WHERE f.loan_id = p.loan_id AND f.batch_no <= p.batch_no) AS has_loan
    FROM typed_payments p
), earlier AS (
    SELECT * FROM placed WHERE has_loan UNION ALL BY NAME SELECT * FROM dwh_payments
), judged AS (
    SELECT p.*, EXISTS (
        SELECT 1 FROM earlier e
        WHERE e.loan_id = p.loan_id AND e.instalment_no = p.instalment_no
          AND e.due_day_offset = p.due_day_offset AND e.pay_day_offset = p.pay_day_offset
          AND (e.batch_no IS NULL OR e.batch_no < p.batch_no)) AS is_stored
    FROM placed p
)
SELECT batch_no,
       count(*) FILTER (new_client) AS clients_added,
       count(*) FILTER (new_loan) AS loans_added,
       count(*) FILTER (has_loan AND NOT is_stored) AS payments_added,
       count(*) FILTER (NOT has_loan) AS payments_orphaned,
       count(*) FILTER (has_loan AND is_stored) AS payments_known,
       coalesce(sum(principal) FILTER (new_loan), 0)::DECIMAL(28, 2) AS principal_added,
       coalesce(sum(paid_amount) FILTER (has_loan AND NOT is_stored), 0)::DECIMAL(28, 2) AS paid_added
FROM (SELECT * FROM firsts
      UNION ALL BY NAME SELECT * FROM judged
      UNION ALL BY NAME SELECT batch_no FROM application_train)
GROUP BY batch_no
