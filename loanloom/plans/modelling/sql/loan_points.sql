-- What each feature adds to each loan's log-odds, and what it would add if it were missing.
SELECT loan_id, feature,
       sum(weight * if(kind = 'numeric', coalesce(number, fill_number) / divisor,
                       (coalesce(v.category, fill_text) = t.category)::DOUBLE)) AS points,
       sum(weight * if(kind = 'numeric', fill_number / divisor,
                       (fill_text = t.category)::DOUBLE)) AS missing_points
FROM (SELECT * FROM loan_numbers UNION ALL BY NAME SELECT * FROM loan_categories) v
JOIN model_terms t USING (feature)
GROUP BY loan_id, feature
