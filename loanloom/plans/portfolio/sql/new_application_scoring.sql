WITH booked AS (
    SELECT * EXCLUDE (client_id, default_flag)
    FROM warehouse_build_job ANTI JOIN dwh_loans USING (loan_id)
), texts AS (
    SELECT * FROM (SELECT loan_id, COLUMNS(* EXCLUDE (loan_id))::VARCHAR FROM booked)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (loan_id))))
), summed AS (
    SELECT loan_id,
           sum(weight * if(kind = 'numeric', coalesce(try_cast(text AS DOUBLE), fill_number) / divisor,
                           (coalesce(text, fill_text) = category)::DOUBLE)) AS points
    FROM texts JOIN model_terms USING (feature)
    GROUP BY loan_id
), scored AS (
    SELECT loan_id, n_instalments IS NOT NULL AS has_history,
           1 / (1 + exp(-(SELECT * FROM saved_intercept) - coalesce(points, 0))) AS pd_score,
           principal AS ead
    FROM booked LEFT JOIN summed USING (loan_id)
)
SELECT *, pd_score * 0.45 * ead AS el FROM scored
