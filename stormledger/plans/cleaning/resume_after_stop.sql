WITH base AS (
    SELECT id, damaged_state_abbreviation AS state, gross_income, habitability_repairs_required
    FROM registrations
    WHERE inspected = 1 AND habitability_repairs_required IS NOT NULL AND id IS NOT NULL
      AND damaged_state_abbreviation IS NOT NULL AND primary_residence IS NOT NULL
),
sizes AS (
    SELECT state, count(*) AS base_rows, count(*) - count(gross_income) AS imputed_rows, count(*) AS place_rows
    FROM base
    GROUP BY state
),
pairs AS (
    SELECT place.state, count(*) AS joined_rows, sum(damage.habitability_repairs_required)::BIGINT AS repairs_needed
    FROM base AS place JOIN base AS damage USING (id)
    GROUP BY place.state
)
SELECT * FROM sizes JOIN pairs USING (state)
