SELECT loan_id,
       row_number() OVER (PARTITION BY loan_id
                          ORDER BY round(points - missing_points, 9) DESC, feature)::INT AS reason_rank,
       feature, points - missing_points AS contribution
FROM loan_points
WHERE round(points - missing_points, 9) > 0
QUALIFY reason_rank <= 3
