WITH coded AS (
    SELECT *, dense_rank() OVER (ORDER BY coalesce(nullif(state, ''), 'nan')) - 1 AS state_encoded
    FROM ml_features
)
SELECT
    row_id,
    target,
    count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight,
    [
        household_composition, gross_income, gross_income_imputed, special_needs, is_owner, res_house,
        res_apartment, res_mobile, res_townhouse, home_owners_insurance, flood_insurance, primary_residence,
        water_level, flood_damage, foundation_damage, foundation_damage_amount, roof_damage, roof_damage_amount,
        ppfvl, destroyed, state_encoded
    ]::DOUBLE[] AS inputs
FROM coded
WHERE (isfinite(COLUMNS(* EXCLUDE (state))) OR isinf(COLUMNS(* EXCLUDE (state))))
