SELECT file_id, cell['sk_id_curr'] AS sk_id_curr,
       cell['num_instalment_number'] AS num_instalment_number,
       cell['days_instalment'] AS days_instalment, cell['days_entry_payment'] AS days_entry_payment,
       cell['amt_instalment'] AS amt_instalment, cell['amt_payment'] AS amt_payment,
       cell['pay_channel'] AS pay_channel
FROM loadable_rows JOIN chosen_files USING (file_id, dataset)
WHERE dataset = 'installments_payments'
