WITH sightings AS (
    SELECT id, 'registrants' AS source FROM registrants
    UNION ALL SELECT id, 'damage' FROM damage_assessment
    UNION ALL SELECT id, 'assistance' FROM assistance_outcomes
    UNION ALL SELECT id, 'locations' FROM locations
),
counts AS (
    SELECT
        id,
        count(*) FILTER (source = 'registrants') AS registrant_rows,
        count(*) FILTER (source = 'damage') AS damage_rows,
        count(*) FILTER (source = 'assistance') AS assistance_rows,
        count(*) FILTER (source = 'locations') AS location_rows
    FROM sightings
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT
    *,
    least(registrant_rows, damage_rows, assistance_rows, location_rows) = 0 AS is_missing,
    greatest(registrant_rows, damage_rows, assistance_rows, location_rows) > 1 AS is_repeated
FROM counts
WHERE is_missing OR is_repeated
