WITH per_feature AS (
    SELECT request_id, feature, number IS NULL AND v.category IS NULL AS is_filled,
           v.category IS NOT NULL AND count(*) FILTER (t.category = v.category) = 0 AS is_unknown,
           sum(weight * if(kind = 'numeric', coalesce(number, fill_number) / divisor,
                           (coalesce(v.category, fill_text) = t.category)::DOUBLE)) AS points
    FROM request_values v LEFT JOIN model_terms t USING (feature)
    GROUP BY request_id, feature, number, v.category
), scored AS (
    SELECT request_id,
           1 / (1 + exp(-(SELECT * FROM saved_intercept) - coalesce(sum(points), 0))) AS pd_score,
           count(*) FILTER (is_filled) AS filled, count(*) FILTER (is_unknown) AS unseen
    FROM per_feature
    GROUP BY request_id
)
SELECT request_id, pd_score, (pd_score >= 0.5)::INT AS predicted_default,
       filled::INT AS n_filled, unseen::INT AS n_unknown
FROM scored
