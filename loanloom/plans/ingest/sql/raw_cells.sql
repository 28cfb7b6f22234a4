-- Every cell of the two raw tables.
SELECT 'application_train' AS dataset, batch_no, column_name, text
FROM application_train
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (batch_no, sent_at))))
UNION ALL
SELECT 'installments_payments', batch_no, column_name, text
FROM installments_payments
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (batch_no, sent_at))))
