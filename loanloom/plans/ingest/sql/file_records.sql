-- Every record of every file, numbered from 1, with its unquoted cells.
WITH split AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''),
                              '(?:[^"\n]|"[^"]*"?)*\n?') AS lines
    FROM landing_files
), ended AS (
    SELECT file_id,
           [regexp_replace(line, '\r?\n$', '') FOR line IN lines
            IF NOT regexp_full_match(line, '(\r?\n)?')] AS records
    FROM split
), numbered AS (
    SELECT file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM ended
)
SELECT file_id, record_no,
       regexp_full_match(record || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') AS is_sound,
       [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
FROM numbered
