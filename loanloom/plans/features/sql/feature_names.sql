-- The model's features, for reports that have a row for each even without data.
SELECT unnest(['income', 'region_rating', 'principal', 'annuity', 'goods_price', 'n_instalments',
               'avg_dpd', 'max_dpd', 'cnt_dpd30p', 'cnt_dpd60p', 'cnt_dpd90p', 'cnt_underpay',
               'cnt_missed']) AS feature, true AS is_numeric
UNION ALL
SELECT unnest(['gender', 'education', 'family_status', 'product_type']), false
