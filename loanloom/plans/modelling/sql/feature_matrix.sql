WITH entries AS (
    SELECT loan_id, feature, 0 AS position, coalesce(number, median) / divisor AS entry
    FROM loan_numbers JOIN numeric_feature_stats USING (feature)
    WHERE n_present > 0
    UNION ALL
    SELECT loan_id, feature, v.position, (coalesce(l.category, m.category) = v.category)::DOUBLE
    FROM loan_categories l
    JOIN category_vocabulary v USING (feature)
    JOIN category_vocabulary m USING (feature)
    WHERE m.is_mode
)
SELECT loan_id,
       coalesce(list(entry ORDER BY list_position(
           ['income', 'region_rating', 'principal', 'annuity', 'goods_price', 'n_instalments',
            'avg_dpd', 'max_dpd', 'cnt_dpd30p', 'cnt_dpd60p', 'cnt_dpd90p', 'cnt_underpay',
            'cnt_missed', 'gender', 'education', 'family_status', 'product_type'], feature),
           position) FILTER (feature IS NOT NULL), []) AS features,
       if(status_default = 1, 1, 0) AS default_flag
FROM dwh_loans LEFT JOIN entries USING (loan_id)
GROUP BY loan_id, status_default
