SELECT
    id,
    habitability_repairs_required AS target,
    household_composition, gross_income, gross_income_imputed, special_needs,
    (own_rent = 'Owner')::BIGINT AS is_owner,
    (residence_type IS NOT DISTINCT FROM 'House/Duplex')::BIGINT AS res_house,
    (residence_type IS NOT DISTINCT FROM 'Apartment')::BIGINT AS res_apartment,
    (residence_type IS NOT DISTINCT FROM 'Mobile Home')::BIGINT AS res_mobile,
    (residence_type IS NOT DISTINCT FROM 'Townhouse')::BIGINT AS res_townhouse,
    home_owners_insurance, flood_insurance, primary_residence,
    water_level, flood_damage, foundation_damage, foundation_damage_amount, roof_damage, roof_damage_amount, rpfvl,
    ppfvl, destroyed,
    damaged_state_abbreviation AS state
FROM damage_assessment JOIN registrants USING (id) JOIN locations USING (id)
WHERE habitability_repairs_required IS NOT NULL AND gross_income IS NOT NULL AND own_rent IN ('Owner', 'Renter')
