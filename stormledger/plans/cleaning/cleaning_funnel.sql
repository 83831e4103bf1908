WITH outcomes AS (
    SELECT
        damaged_state_abbreviation AS state,
        CASE
            WHEN inspected IS DISTINCT FROM 1 THEN 'not_inspected'
            WHEN habitability_repairs_required IS NULL THEN 'no_label'
            WHEN id IS NULL THEN 'no_id'
            WHEN damaged_state_abbreviation IS NULL THEN 'no_state'
            WHEN primary_residence IS NULL THEN 'no_residence_status'
            ELSE 'kept'
        END AS outcome
    FROM registrations
)
SELECT state, outcome, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_state
FROM outcomes
GROUP BY state, outcome
