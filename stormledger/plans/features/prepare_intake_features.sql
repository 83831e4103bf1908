WITH medians AS (
    SELECT damaged_state_abbreviation, median(gross_income) AS median_income
    FROM registrations
    WHERE gross_income > 0
    GROUP BY damaged_state_abbreviation
),
codes AS (
    SELECT damaged_state_abbreviation, row_number() OVER (ORDER BY damaged_state_abbreviation) - 1 AS code
    FROM registrations
    WHERE damaged_state_abbreviation IS NOT NULL
    GROUP BY damaged_state_abbreviation
)
SELECT
    event_id,
    id,
    household_composition,
    coalesce(gross_income, median_income, 0)::DOUBLE AS gross_income,
    (gross_income IS NULL)::BIGINT AS gross_income_imputed,
    special_needs,
    (CASE own_rent WHEN 'Owner' THEN 1 WHEN 'Renter' THEN 0 END)::BIGINT AS is_owner,
    (residence_type IS NOT DISTINCT FROM 'House/Duplex')::BIGINT AS res_house,
    (residence_type IS NOT DISTINCT FROM 'Apartment')::BIGINT AS res_apartment,
    (residence_type IS NOT DISTINCT FROM 'Mobile Home')::BIGINT AS res_mobile,
    (residence_type IS NOT DISTINCT FROM 'Townhouse')::BIGINT AS res_townhouse,
    home_owners_insurance,
    flood_insurance,
    primary_residence,
    coalesce(code, (SELECT count(*) FROM codes)) AS state_encoded
FROM (SELECT DISTINCT * FROM intake_events)
LEFT JOIN medians USING (damaged_state_abbreviation)
LEFT JOIN codes USING (damaged_state_abbreviation)
