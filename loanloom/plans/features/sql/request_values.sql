-- One row per request and feature; numbers that are not finite count as missing.
WITH requests AS (SELECT DISTINCT * EXCLUDE (requested_at) FROM score_requests)
SELECT request_id, feature, if(isfinite(number), number, NULL) AS number, NULL AS category
FROM (SELECT * EXCLUDE (gender, education, family_status, product_type) FROM requests)
     UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
UNION ALL
SELECT request_id, feature, NULL, category
FROM requests
     UNPIVOT INCLUDE NULLS (category FOR feature IN (gender, education, family_status, product_type))
