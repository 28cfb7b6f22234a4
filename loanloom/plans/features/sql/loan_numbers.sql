-- The numeric features of the modelling view, one row per loan and feature.
SELECT * FROM (
    SELECT loan_id, default_flag,
           COLUMNS(* EXCLUDE (loan_id, client_id, default_flag,
                              gender, education, family_status, product_type))::DOUBLE
    FROM model_dataset
) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (loan_id, default_flag))))
