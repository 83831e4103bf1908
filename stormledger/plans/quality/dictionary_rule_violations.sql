WITH rules (rule_name, column_names) AS (
    VALUES
    ('uuid', ['id']),
    ('zip', ['damaged_zip_code']),
    ('tenure', ['own_rent']),
    ('positive', ['household_composition', 'census_block_id']),
    ('non_negative', [
        'gross_income', 'water_level', 'rpfvl', 'ppfvl', 'foundation_damage_amount', 'roof_damage_amount',
        'rental_assistance_amount', 'repair_amount', 'replacement_amount'
    ]),
    ('flag', [
        'special_needs', 'home_owners_insurance', 'flood_insurance', 'inspected', 'habitability_repairs_required',
        'destroyed', 'flood_damage', 'foundation_damage', 'roof_damage', 'tsa_checked_in', 'primary_residence',
        'tsa_eligible', 'rental_assistance_eligible', 'repair_assistance_eligible',
        'replacement_assistance_eligible', 'sba_eligible', 'personal_property_eligible'
    ])
),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM registrations) ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT
    column_name,
    rule_name,
    count(cell) AS checked_rows,
    count(cell) FILTER (NOT CASE rule_name
        WHEN 'uuid' THEN regexp_full_match(cell, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
        WHEN 'zip' THEN regexp_full_match(cell, '[0-9]{5}')
        WHEN 'tenure' THEN cell IN ('Owner', 'Renter', 'Unknown')
        WHEN 'positive' THEN TRY_CAST(cell AS DOUBLE) > 0
        WHEN 'non_negative' THEN TRY_CAST(cell AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(cell AS DOUBLE))
        WHEN 'flag' THEN cell IN ('0', '1')
    END) AS violations,
    violations = 0 AS passed
FROM (SELECT rule_name, unnest(column_names) AS column_name FROM rules)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, rule_name
