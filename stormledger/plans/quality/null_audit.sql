WITH counts AS (
    UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM registrations)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
SELECT
    column_name,
    null_count,
    round_even(1000 * null_count / row_count, 0) / 10 AS pct_null,
    row_number() OVER (ORDER BY null_count DESC, column_name) AS sort_order
FROM counts
WHERE null_count > 0
