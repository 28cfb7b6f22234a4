SELECT coalesce(sum(weight), 0) FROM model_terms WHERE kind = 'intercept'
