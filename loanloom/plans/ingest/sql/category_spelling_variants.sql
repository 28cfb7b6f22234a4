WITH spellings AS (
    SELECT column_name, text AS spelling, rtrim(lower(text), ' ') AS folded, count(*) AS n_rows
    FROM raw_cells
    WHERE text IS NOT NULL AND (column_name = 'code_gender' OR column_name LIKE 'name%')
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, folded
                                ORDER BY n_rows DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
