WITH split AS (
    SELECT *,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))+') AS is_closed,
        [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM registration_lines
),
header AS (SELECT line, fields FROM split WHERE line_no = 1 ORDER BY file_name LIMIT 1),
cells AS (
    SELECT nullif(unnest(fields), '') AS field, generate_subscripts(fields, 1) AS ordinal
    FROM split
    WHERE line_no > 1 AND is_closed AND line <> (SELECT line FROM header)
      AND len(fields) <= (SELECT len(fields) FROM header)
),
counts AS (
    SELECT
        ordinal,
        column_name,
        count(field) AS filled_values,
        count(TRY_CAST(field AS BIGINT)) FILTER (regexp_full_match(field, '-?[0-9]+')) AS integer_values,
        count(*) FILTER (regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) AS number_values,
        count(try_strptime(field, '%Y-%m-%dT%H:%M:%S.%gZ')) FILTER (length(field) = 24) AS timestamp_values,
        count(*) FILTER (regexp_matches(field, '^0[0-9]')) AS leading_zero_values
    FROM (SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1) AS ordinal FROM header)
    LEFT JOIN cells USING (ordinal)
    GROUP BY ordinal, column_name
)
SELECT
    ordinal,
    column_name,
    CASE
        WHEN filled_values = 0 OR leading_zero_values > 0 THEN 'string'
        WHEN integer_values = filled_values THEN 'bigint'
        WHEN number_values = filled_values THEN 'double'
        WHEN timestamp_values = filled_values THEN 'timestamp'
        ELSE 'string'
    END AS column_type,
    * EXCLUDE (ordinal, column_name)
FROM counts
