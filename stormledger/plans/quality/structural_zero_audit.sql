-- The row of nulls counts for nothing, but keeps every pair in the result of an empty table.
WITH homes AS (FROM registrations UNION ALL BY NAME SELECT NULL AS id),
pairs (flag_column, amount_column, inspected, flag, amount) AS (
    SELECT 'flood_damage', 'water_level',
        inspected, flood_damage, water_level FROM homes
    UNION ALL
    SELECT 'foundation_damage', 'foundation_damage_amount',
        inspected, foundation_damage, foundation_damage_amount FROM homes
    UNION ALL
    SELECT 'roof_damage', 'roof_damage_amount',
        inspected, roof_damage, roof_damage_amount FROM homes
    UNION ALL
    SELECT 'rental_assistance_eligible', 'rental_assistance_amount',
        inspected, rental_assistance_eligible, rental_assistance_amount FROM homes
    UNION ALL
    SELECT 'repair_assistance_eligible', 'repair_amount',
        inspected, repair_assistance_eligible, repair_amount FROM homes
    UNION ALL
    SELECT 'replacement_assistance_eligible', 'replacement_amount',
        inspected, replacement_assistance_eligible, replacement_amount FROM homes
)
SELECT
    flag_column,
    amount_column,
    count(*) FILTER (inspected = 1 AND amount IS NULL) AS null_amounts,
    count(*) FILTER (inspected = 1 AND amount IS NULL AND flag = 0) AS structural_nulls,
    count(*) FILTER (inspected = 1 AND amount IS NULL AND flag = 1) AS suspect_nulls,
    null_amounts - structural_nulls - suspect_nulls AS undecided_nulls,
    count(*) FILTER (inspected = 1 AND flag = 0 AND amount > 0 AND (isfinite(amount) OR isinf(amount)))
        AS unflagged_amounts
FROM pairs
GROUP BY flag_column, amount_column
