SELECT sk_id_curr, batch_no, loan_id,
       CASE WHEN loan_id IS NULL THEN 'bad_id'
            WHEN client_too_long OR loan_too_long THEN 'too_long'
            ELSE 'conflict' END AS reason
FROM typed_applications ANTI JOIN accepted_applications USING (loan_id)
