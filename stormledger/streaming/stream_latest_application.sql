SELECT
    id,
    event_id,
    submitted_at,
    min(submitted_at) OVER (PARTITION BY id) AS first_submitted_at,
    count(DISTINCT event_id) OVER (PARTITION BY id) AS versions,
    disaster_number, damaged_city, damaged_state_abbreviation, damaged_zip_code, census_block_id, census_year,
    household_composition, gross_income, special_needs, own_rent, residence_type, home_owners_insurance,
    flood_insurance, primary_residence
FROM intake_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, event_id DESC) = 1
