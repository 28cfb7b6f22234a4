SELECT feature, category, count(*) AS n_loans,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS position,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_mode,
       n_loans + if(is_mode, any_value(n_null), 0) AS n_after_fill
FROM (SELECT *, count(*) FILTER (category IS NULL) OVER (PARTITION BY feature) AS n_null
      FROM loan_categories)
WHERE category IS NOT NULL
GROUP BY feature, category
