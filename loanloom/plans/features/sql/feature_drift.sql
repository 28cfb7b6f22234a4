WITH sides AS (
    SELECT feature, bin, true AS is_old FROM loan_bins
    UNION ALL
    SELECT feature,
           if(number IS NULL, category,
              len([edge FOR edge IN coalesce(edges, []) IF edge < number])::VARCHAR), false
    FROM request_values LEFT JOIN decile_edges USING (feature)
), bins AS (
    SELECT feature, bin, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
    FROM sides
    GROUP BY ALL
), shares AS (
    SELECT *, (n_old + 0.5) / (sum(n_old) OVER own + count(*) OVER own / 2) AS old_share,
           (n_new + 0.5) / (sum(n_new) OVER own + count(*) OVER own / 2) AS new_share
    FROM bins
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(n_old) AS n_bins,
       coalesce(sum(n_old) FILTER (bin IS NULL), 0)::BIGINT AS n_missing_baseline,
       coalesce(sum(n_new) FILTER (bin IS NULL), 0)::BIGINT AS n_missing_requests,
       coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi
FROM feature_names LEFT JOIN shares USING (feature)
GROUP BY feature
