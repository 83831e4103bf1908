-- The row of nulls counts for nothing, but keeps every feature in the result of an empty table.
WITH both_sides AS (
    SELECT false AS is_new, *
    FROM registrations
    WHERE inspected = 1 AND habitability_repairs_required IS NOT NULL AND id IS NOT NULL
      AND damaged_state_abbreviation IS NOT NULL AND primary_residence IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_new, * FROM intake_events
    UNION ALL BY NAME
    SELECT NULL AS is_new
),
banded AS (
    SELECT * REPLACE (
        CASE WHEN gross_income IS NOT NULL THEN least(greatest(floor(gross_income / 10000), 0), 20) END AS gross_income
    )
    FROM both_sides
),
cells AS (
    SELECT
        is_new,
        unnest([
            'damaged_state_abbreviation', 'household_composition', 'gross_income', 'special_needs', 'own_rent',
            'residence_type', 'home_owners_insurance', 'flood_insurance', 'primary_residence'
        ]) AS feature,
        unnest([
            damaged_state_abbreviation::VARCHAR, household_composition::VARCHAR, gross_income::VARCHAR,
            special_needs::VARCHAR, own_rent::VARCHAR, residence_type::VARCHAR, home_owners_insurance::VARCHAR,
            flood_insurance::VARCHAR, primary_residence::VARCHAR
        ]) AS bucket
    FROM banded
),
counts AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS known_rows, count(*) FILTER (is_new) AS new_rows
    FROM cells
    GROUP BY feature, bucket
),
shares AS (
    SELECT
        *,
        known_rows / nullif(sum(known_rows) OVER (PARTITION BY feature), 0) AS known_share,
        new_rows / nullif(sum(new_rows) OVER (PARTITION BY feature), 0) AS new_share
    FROM counts
)
SELECT
    feature,
    count(*) FILTER (known_rows + new_rows > 0) AS bucket_count,
    sum(abs(known_share - new_share)) / 2 AS distance,
    coalesce(sum(new_rows) FILTER (known_rows = 0), 0)::BIGINT AS unseen_rows
FROM shares
GROUP BY feature
