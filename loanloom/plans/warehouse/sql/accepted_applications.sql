SELECT *
FROM (SELECT DISTINCT * EXCLUDE (batch_no) FROM application_versions)
QUALIFY count(*) OVER (PARTITION BY loan_id) = 1 AND NOT client_too_long AND NOT loan_too_long
