-- The row of nulls counts for nothing, but keeps every feature in the result of an empty table.
WITH complete AS (
    SELECT COLUMNS(* EXCLUDE (row_id, state))::DOUBLE
    FROM ml_features
    WHERE (isfinite(COLUMNS(* EXCLUDE (state))) OR isinf(COLUMNS(* EXCLUDE (state))))
)
SELECT
    feature,
    avg(cell) FILTER (target = 0) AS mean_no_repairs,
    avg(cell) FILTER (target = 1) AS mean_repairs,
    nullif(corr(cell, target), 'NaN') AS corr_target,
    nullif(corr(cell, CASE WHEN rpfvl > 0 THEN ln(1 + rpfvl) END), 'NaN') AS corr_log_loss
FROM (FROM complete UNION ALL BY NAME SELECT NULL AS target)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (target, rpfvl))))
GROUP BY feature
