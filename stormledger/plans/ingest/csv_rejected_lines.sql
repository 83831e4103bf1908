WITH split AS (
    SELECT *,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))+') AS is_closed,
        [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM registration_lines
),
layout AS (
    SELECT ordinal_position AS ordinal, column_name, data_type
    FROM information_schema.columns
    WHERE table_name = 'registrations'
),
misfits AS (
    SELECT line_id, arg_min(column_name, ordinal) AS bad_column
    FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS ordinal FROM split)
    JOIN layout USING (ordinal)
    WHERE field <> '' AND NOT CASE data_type
        WHEN 'VARCHAR' THEN true
        WHEN 'BIGINT' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
        ELSE try_strptime(field, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) IS NOT NULL
    END
    GROUP BY line_id
),
judged AS (
    SELECT *,
        CASE
            WHEN line = '' THEN 'empty'
            WHEN NOT is_closed THEN 'unclosed_quote'
            WHEN len(fields) > 42 THEN 'too_many_fields'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM split LEFT JOIN misfits USING (line_id)
)
SELECT line_id, file_name, line_no, reason, CASE WHEN reason = 'bad_value' THEN bad_column END AS bad_column, line
FROM judged
WHERE line_no > 1 AND reason IS NOT NULL
