WITH coded AS (
    SELECT *, dense_rank() OVER (ORDER BY coalesce(nullif(state, ''), 'nan')) - 1 AS state_encoded
    FROM ml_features
)
SELECT * EXCLUDE (state)
FROM coded
WHERE (isfinite(COLUMNS(* EXCLUDE (state))) OR isinf(COLUMNS(* EXCLUDE (state))))
