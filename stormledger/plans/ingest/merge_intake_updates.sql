WITH latest AS (
    SELECT *
    FROM intake_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT
    id, disaster_number, damaged_city, damaged_state_abbreviation, damaged_zip_code, census_block_id, census_year,
    household_composition, gross_income, special_needs, own_rent, residence_type, home_owners_insurance,
    flood_insurance, primary_residence,
    event_id,
    CASE WHEN id IN (SELECT id FROM registrations) THEN 'updated' ELSE 'inserted' END AS origin
FROM latest
UNION ALL
SELECT
    id, disaster_number, damaged_city, damaged_state_abbreviation, damaged_zip_code, census_block_id, census_year,
    household_composition, gross_income, special_needs, own_rent, residence_type, home_owners_insurance,
    flood_insurance, primary_residence,
    NULL,
    'kept'
FROM registrations ANTI JOIN latest USING (id)
