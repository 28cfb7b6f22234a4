-- The categorical features of the modelling view, one row per loan and feature.
SELECT loan_id, default_flag, feature, category
FROM model_dataset
     UNPIVOT INCLUDE NULLS (category FOR feature IN (gender, education, family_status, product_type))
