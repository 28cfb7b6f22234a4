WITH numbers AS (
    SELECT *, column_name LIKE 'amt%' AS is_amount,
           regexp_extract(text, '^ *([+-]?[0-9]+)([.]0+)? *$', 1) AS digits,
           if(column_name = 'sk_id_curr', try_cast(digits AS BIGINT), try_cast(digits AS INT))
               IS NOT NULL AS fits,
           if(is_amount,
              regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
                  AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL,
              fits AND text NOT LIKE '%.%') AS converts
    FROM raw_cells
    WHERE regexp_matches(column_name, '^(sk_id_curr|target|region_|amt_|num_|days_)')
)
SELECT dataset, batch_no, column_name,
       count(*) - count(text) AS n_null,
       count(text) FILTER (converts) AS n_converted,
       count(text) FILTER (NOT converts) AS n_failed,
       count(text) FILTER (NOT converts AND NOT is_amount AND fits) AS n_whole_float
FROM numbers
GROUP BY ALL
