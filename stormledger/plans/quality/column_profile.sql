WITH layout AS (
    SELECT column_name, ordinal_position::BIGINT AS ordinal, data_type
    FROM information_schema.columns
    WHERE table_name = 'registrations'
),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM registrations) ON COLUMNS(*) INTO NAME column_name VALUE cell),
typed AS (
    SELECT *, CASE WHEN data_type IN ('BIGINT', 'DOUBLE') THEN cell::DOUBLE END AS number
    FROM layout LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(data_type, ' ', 1)) END AS column_type,
    (SELECT count(*) FROM registrations) AS row_count,
    (SELECT count(*) FROM layout) AS column_count,
    (SELECT count(*) FROM registrations) - count(cell) AS null_count,
    count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell END) AS distinct_count,
    CASE WHEN data_type IN ('BIGINT', 'DOUBLE') THEN count(*) FILTER (number = 0) END AS zero_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM typed
GROUP BY column_name, ordinal, data_type
