WITH applicants AS (
    SELECT
        *,
        coalesce(inspected = 1, false)::INT AS was_inspected,
        coalesce(inspected = 1 AND habitability_repairs_required IS NOT NULL, false)::INT AS was_labelled
    FROM registrations
),
segments AS (
    SELECT
        *,
        unnest(['damaged_state_abbreviation', 'own_rent', 'residence_type', 'special_needs', 'home_owners_insurance'])
            AS dimension,
        unnest([
            damaged_state_abbreviation, own_rent, residence_type, special_needs::VARCHAR, home_owners_insurance::VARCHAR
        ]) AS segment
    FROM applicants
)
SELECT
    dimension,
    segment,
    count(*) AS applications,
    avg(was_inspected) AS inspected_share,
    avg(was_labelled) AS labelled_share,
    avg((gross_income IS NULL)::INT) AS income_missing_share,
    avg(was_labelled) / (SELECT nullif(avg(was_labelled), 0) FROM applicants) AS representation
FROM segments
GROUP BY dimension, segment
