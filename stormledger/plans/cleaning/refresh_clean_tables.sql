WITH applications AS (
    SELECT
        id, disaster_number, damaged_city, damaged_state_abbreviation, damaged_zip_code, census_block_id,
        census_year, household_composition, gross_income, special_needs, own_rent, residence_type,
        home_owners_insurance, flood_insurance, primary_residence
    FROM intake_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, event_id DESC) = 1
), visits AS (
    SELECT
        id, 1 AS inspected, habitability_repairs_required, destroyed, water_level, flood_damage, foundation_damage,
        foundation_damage_amount, roof_damage, roof_damage_amount, rpfvl, ppfvl
    FROM inspection_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY inspected_at DESC NULLS LAST, event_id DESC) = 1
), applied AS (
    SELECT * FROM registrations ANTI JOIN applications USING (id)
    UNION ALL BY NAME
    SELECT applications.*, registrations.* EXCLUDE (
        id, disaster_number, damaged_city, damaged_state_abbreviation, damaged_zip_code, census_block_id,
        census_year, household_composition, gross_income, special_needs, own_rent, residence_type,
        home_owners_insurance, flood_insurance, primary_residence
    )
    FROM applications LEFT JOIN registrations ON applications.id = registrations.id
), refreshed AS (
    SELECT * FROM applied ANTI JOIN visits USING (id)
    UNION ALL BY NAME
    SELECT visits.*, applied.* EXCLUDE (
        id, inspected, habitability_repairs_required, destroyed, water_level, flood_damage, foundation_damage,
        foundation_damage_amount, roof_damage, roof_damage_amount, rpfvl, ppfvl
    )
    FROM applied JOIN visits ON applied.id = visits.id
), medians AS (
    SELECT damaged_state_abbreviation, median(gross_income) AS median_income
    FROM refreshed
    WHERE gross_income > 0
    GROUP BY damaged_state_abbreviation
)
SELECT
    id, disaster_number, census_block_id, census_year, damaged_city, damaged_state_abbreviation, damaged_zip_code,
    household_composition, coalesce(gross_income, median_income, 0)::DOUBLE AS gross_income,
    (gross_income IS NULL)::BIGINT AS gross_income_imputed, special_needs, own_rent, residence_type,
    home_owners_insurance, flood_insurance, primary_residence, inspected, habitability_repairs_required, destroyed,
    coalesce(water_level, 0) AS water_level, flood_damage, foundation_damage,
    coalesce(foundation_damage_amount, 0) AS foundation_damage_amount, roof_damage,
    coalesce(roof_damage_amount, 0) AS roof_damage_amount, coalesce(rpfvl, 0) AS rpfvl, coalesce(ppfvl, 0) AS ppfvl,
    tsa_eligible, tsa_checked_in, rental_assistance_eligible,
    coalesce(rental_assistance_amount, 0) AS rental_assistance_amount, repair_assistance_eligible,
    coalesce(repair_amount, 0) AS repair_amount, replacement_assistance_eligible,
    coalesce(replacement_amount, 0) AS replacement_amount, sba_eligible, renter_damage_level,
    personal_property_eligible
FROM refreshed LEFT JOIN medians USING (damaged_state_abbreviation)
WHERE inspected = 1 AND habitability_repairs_required IS NOT NULL AND id IS NOT NULL
  AND damaged_state_abbreviation IS NOT NULL AND primary_residence IS NOT NULL
