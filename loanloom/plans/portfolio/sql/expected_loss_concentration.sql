SELECT loan_id, el, row_number() OVER by_loss AS loss_rank,
       loss_rank / count(*) OVER () AS loan_share,
       sum(el) OVER by_loss / sum(el) OVER () AS loss_share
FROM loan_exposures
WHERE el > 0
WINDOW by_loss AS (ORDER BY el DESC, loan_id)
