SELECT *, false AS is_new FROM dwh_clients
UNION ALL
SELECT loan_id, gender, income, education, family_status, region_rating, true
FROM accepted_applications
WHERE loan_id NOT IN (SELECT client_id FROM dwh_clients)
