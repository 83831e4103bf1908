WITH medians AS (
    SELECT damaged_state_abbreviation, median(gross_income) AS median_income
    FROM registrations
    WHERE gross_income > 0
    GROUP BY damaged_state_abbreviation
),
base AS (
    SELECT
        id, disaster_number, census_block_id, census_year, damaged_city, damaged_state_abbreviation,
        damaged_zip_code, household_composition, coalesce(gross_income, median_income, 0)::DOUBLE AS gross_income,
        (gross_income IS NULL)::BIGINT AS gross_income_imputed, special_needs, own_rent, residence_type,
        home_owners_insurance, flood_insurance, primary_residence, inspected, habitability_repairs_required,
        destroyed, coalesce(water_level, 0) AS water_level, flood_damage, foundation_damage,
        coalesce(foundation_damage_amount, 0) AS foundation_damage_amount, roof_damage,
        coalesce(roof_damage_amount, 0) AS roof_damage_amount, coalesce(rpfvl, 0) AS rpfvl,
        coalesce(ppfvl, 0) AS ppfvl, tsa_eligible, tsa_checked_in, rental_assistance_eligible,
        coalesce(rental_assistance_amount, 0) AS rental_assistance_amount, repair_assistance_eligible,
        coalesce(repair_amount, 0) AS repair_amount, replacement_assistance_eligible,
        coalesce(replacement_amount, 0) AS replacement_amount, sba_eligible, renter_damage_level,
        personal_property_eligible
    FROM registrations LEFT JOIN medians USING (damaged_state_abbreviation)
    WHERE inspected = 1 AND habitability_repairs_required IS NOT NULL AND id IS NOT NULL
      AND damaged_state_abbreviation IS NOT NULL AND primary_residence IS NOT NULL
),
layouts (table_name, column_names) AS (
    VALUES
    ('registrants', [
        'id', 'household_composition', 'gross_income', 'gross_income_imputed', 'special_needs', 'own_rent',
        'residence_type', 'home_owners_insurance', 'flood_insurance', 'primary_residence'
    ]),
    ('damage_assessment', [
        'id', 'inspected', 'habitability_repairs_required', 'destroyed', 'water_level', 'flood_damage',
        'foundation_damage', 'foundation_damage_amount', 'roof_damage', 'roof_damage_amount', 'rpfvl', 'ppfvl'
    ]),
    ('assistance_outcomes', [
        'id', 'tsa_eligible', 'tsa_checked_in', 'rental_assistance_eligible', 'rental_assistance_amount',
        'repair_assistance_eligible', 'repair_amount', 'replacement_assistance_eligible', 'replacement_amount',
        'sba_eligible', 'renter_damage_level', 'personal_property_eligible'
    ]),
    ('locations', [
        'id', 'disaster_number', 'damaged_city', 'damaged_state_abbreviation', 'damaged_zip_code',
        'census_block_id', 'census_year'
    ])
),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM base) ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
means AS (
    UNPIVOT (
        SELECT avg(COLUMNS(* EXCLUDE (
            id, damaged_city, damaged_state_abbreviation, damaged_zip_code, own_rent, residence_type,
            renter_damage_level
        )))
        FROM base
    ) ON COLUMNS(*) INTO NAME column_name VALUE mean_value
)
SELECT
    table_name,
    column_name,
    (SELECT count(*) FROM base) AS row_count,
    (SELECT count(*) FROM (SELECT id FROM base GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
    null_count,
    mean_value
FROM (SELECT table_name, unnest(column_names) AS column_name FROM layouts)
JOIN nulls USING (column_name)
LEFT JOIN means USING (column_name)
