WITH repeated AS (SELECT * FROM registrations WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1),
variety AS (
    UNPIVOT (SELECT id, count(DISTINCT [COLUMNS(* EXCLUDE (id))]) FROM repeated GROUP BY id)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE different_values
),
differences AS (
    SELECT
        id,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (different_values > 1), '')
            AS differing_columns
    FROM variety
    GROUP BY id
)
SELECT id, row_count, version_count, differing_columns
FROM (SELECT id, count(*) AS row_count, count(DISTINCT repeated) AS version_count FROM repeated GROUP BY id)
JOIN differences USING (id)
