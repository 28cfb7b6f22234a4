WITH marked AS (
    SELECT *, delay > 0 AND lag(delay, 1, 0) OVER in_order <= 0 AS starts,
           max(step) OVER (PARTITION BY loan_id) AS last_step
    FROM stored_instalments
    WINDOW in_order AS (PARTITION BY loan_id ORDER BY step)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY loan_id ORDER BY step) AS spell_no
    FROM marked
)
SELECT loan_id, spell_no, min(due_day_offset) AS first_due_day, max(due_day_offset) AS last_due_day,
       count(*) AS n_instalments, max(delay) AS max_dpd, max(step) < max(last_step) AS cured
FROM numbered
WHERE delay > 0
GROUP BY loan_id, spell_no
