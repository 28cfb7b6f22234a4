-- The different typed versions of each id in each batch.
SELECT DISTINCT * EXCLUDE (sk_id_curr) FROM typed_applications WHERE loan_id IS NOT NULL
