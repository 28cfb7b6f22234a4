SELECT actual, predicted, count(loan_id) AS n_loans
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN scored_loans USING (actual, predicted)
GROUP BY ALL
